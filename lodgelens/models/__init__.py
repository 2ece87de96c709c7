"""Statistical models of revenue, churn, occupancy and supply."""

"""Storage layer: Parquet folders, keyed tables, catalog tables and shared scratch space."""

"""SQL definitions of the six data marts.

The marts are defined in SQL so they can be registered as catalog views. Any session or dashboard
can query them, and they stay up to date when the fact tables are republished.
"""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import DataFrame

from lodgelens.operators.ranking import ntile_sql, quantile_inputs_sql
from lodgelens.schemas import FACT_SCHEMAS, NEIGHBOURHOOD_MONTH_KEY

# Income tier labels, from lowest to highest.
INCOME_GROUPS = ("Low", "Mid", "High")

# Concentration risk is high or medium when the largest host's share exceeds these thresholds.
HIGH_CONCENTRATION_THRESHOLD = 0.20
MEDIUM_CONCENTRATION_THRESHOLD = 0.10

# A neighbourhood with more listings than the city average is oversupplied. The risk is high if its
# review count is also below average.
CITY_MEAN_EXPRS = {
    "mean_listings": "avg(listing_count)",
    "mean_reviews": "avg(review_count)",
}
SATURATION_RISK_EXPR = """if(listing_count > mean_listings,
    if(review_count < mean_reviews, 'High Risk', 'Medium Risk'), 'Low Risk')"""


def _with_income_tiers(
    source: str, *tie_breakers: str, landmarks: str | None = None
) -> str:
    """Return SQL that adds ``income_tile`` and ``income_group`` from each city's income terciles."""
    order_by = ["median_income", "neighbourhood_cleansed", *tie_breakers]
    tiled_sql = ntile_sql(
        source, "city", order_by, len(INCOME_GROUPS), "income_tile", landmarks=landmarks
    )
    labels = ", ".join(f"'{label}'" for label in INCOME_GROUPS)
    return f"(SELECT *, elt(income_tile, {labels}) AS income_group FROM ({tiled_sql}))"


_TIERED_MONTHS_SQL = _with_income_tiers("{fact_neighborhood_month}", "year", "month")

_LATEST_MONTHS_SQL = """(
    SELECT city, neighbourhood_cleansed, latest.*
    FROM (
        SELECT city, neighbourhood_cleansed,
               max(struct(year, month, listing_count, review_count, avg_reviews_per_month,
                          avg_availability_365, avg_estimated_occupancy, median_income)) AS latest
        FROM {fact_neighborhood_month}
        GROUP BY city, neighbourhood_cleansed))"""


def _with_latest_income(source: str) -> str:
    """Return SQL that adds each neighbourhood's latest ``median_income`` (null for a null join key)."""
    return f"""(
        SELECT own.*, latest.median_income
        FROM {source} AS own
        LEFT JOIN {_LATEST_MONTHS_SQL} AS latest USING (city, neighbourhood_cleansed))"""


def _market_health_sql() -> str:
    return f"""
        SELECT {", ".join(FACT_SCHEMAS["fact_neighborhood_month"])}, income_tile, income_group
        FROM {_TIERED_MONTHS_SQL}"""


def _price_supply_trends_sql() -> str:
    grain = [*NEIGHBOURHOOD_MONTH_KEY, "room_type"]
    listings_sql = quantile_inputs_sql(
        "{fact_listing_summary}",
        grain,
        "estimated_revenue_l365d",
        {"middling_revenue": 0.5},
        filtered_by="city",
    )
    return f"""
        WITH periods AS (
            SELECT {", ".join(grain)},
                   count(listing_id) AS listing_count,
                   percentile(middling_revenue, 0.5) AS median_revenue,
                   avg(estimated_revenue_l365d) AS avg_revenue,
                   avg(estimated_occupancy_l365d) AS avg_occupancy,
                   avg(availability_365) AS avg_availability,
                   try_sum(number_of_reviews) AS total_reviews
            FROM ({listings_sql})
            GROUP BY ALL
        ), paired AS (
            SELECT *, lag(listing_count) OVER series AS previous_count
            FROM periods
            WINDOW series AS (
                PARTITION BY city, neighbourhood_cleansed, room_type ORDER BY year, month)
        )
        SELECT * EXCEPT (previous_count),
               listing_count - previous_count AS mom_listing_change,
               try_divide(listing_count - previous_count, previous_count) AS mom_listing_growth_rate
        FROM paired"""


def _roomtype_by_income_sql() -> str:
    # The tier query references this subquery twice. The HAVING clause is always true, but it keeps
    # column pruning identical for both references so they share one scan and one shuffle.
    room_types_sql = """(
        SELECT city, neighbourhood_cleansed, room_type,
               count(listing_id) AS listing_count,
               avg(estimated_occupancy_l365d) AS avg_occupancy,
               avg(estimated_revenue_l365d) AS avg_revenue,
               avg(reviews_per_month) AS avg_reviews
        FROM {fact_listing_summary}
        GROUP BY city, neighbourhood_cleansed, room_type
        HAVING greatest(listing_count, avg_occupancy, avg_revenue, avg_reviews) >= 0)"""
    incomes_sql = f"(SELECT *, '' AS room_type FROM {_LATEST_MONTHS_SQL})"
    tiered_sql = _with_income_tiers(
        _with_latest_income(room_types_sql), "room_type", landmarks=incomes_sql
    )
    return f"SELECT * EXCEPT (income_tile) FROM {tiered_sql}"


def _income_tier_comparison_sql() -> str:
    return f"""
        SELECT city, income_group, year, month,
               avg(median_income) AS avg_median_income,
               sum(listing_count) AS total_listings,
               try_sum(review_count) AS total_reviews,
               avg(avg_estimated_occupancy) AS avg_occupancy
        FROM {_TIERED_MONTHS_SQL}
        GROUP BY ALL"""


def _host_concentration_sql() -> str:
    hosts_sql = _with_latest_income("{fact_host_summary}")
    return f"""
        SELECT {", ".join(FACT_SCHEMAS["fact_host_summary"])},
               try_divide(largest_host_size, total_listings) AS largest_host_share,
               CASE WHEN largest_host_share > {HIGH_CONCENTRATION_THRESHOLD}D THEN 'High'
                    WHEN largest_host_share > {MEDIUM_CONCENTRATION_THRESHOLD}D THEN 'Medium'
                    ELSE 'Low' END AS concentration_risk,
               median_income, income_group
        FROM {_with_income_tiers(hosts_sql, landmarks=_LATEST_MONTHS_SQL)}"""


def _saturation_risk_sql() -> str:
    city_means_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in CITY_MEAN_EXPRS.items()
    )
    return f"""
        SELECT city, neighbourhood_cleansed, listing_count, review_count, avg_estimated_occupancy,
               median_income, income_group, {SATURATION_RISK_EXPR} AS saturation_risk
        FROM {_with_income_tiers(_LATEST_MONTHS_SQL)}
        JOIN (SELECT city, {city_means_sql} FROM {_LATEST_MONTHS_SQL} GROUP BY city) USING (city)"""


# SQL template for each mart, with brace placeholders for the fact tables it reads.
MARTS = {
    "vw_market_health": _market_health_sql(),
    "vw_price_supply_trends": _price_supply_trends_sql(),
    "vw_roomtype_by_income": _roomtype_by_income_sql(),
    "vw_income_tier_comparison": _income_tier_comparison_sql(),
    "vw_host_concentration": _host_concentration_sql(),
    "vw_saturation_risk": _saturation_risk_sql(),
}


def get_mart_dependencies(name: str) -> list[str]:
    """Return the names of the fact tables that a mart reads."""
    return sorted({field for _, field, _, _ in Formatter().parse(MARTS[name]) if field})


def render_mart_sql(name: str, tables: Mapping[str, str]) -> str:
    """Render a mart's SQL against catalog tables, given as ``{fact: table name}``."""
    return MARTS[name].format_map(tables)


def build_mart(name: str, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Build a mart from stored or checkpointed DataFrames, given as ``{fact: DataFrame}``."""
    required_facts = {fact: facts[fact] for fact in get_mart_dependencies(name)}
    return next(iter(required_facts.values())).sparkSession.sql(
        MARTS[name], **required_facts
    )


def get_latest_months(neighborhood_month: DataFrame) -> DataFrame:
    """Return the latest fact row for each neighbourhood, regardless of its age."""
    return neighborhood_month.sparkSession.sql(
        _LATEST_MONTHS_SQL, fact_neighborhood_month=neighborhood_month
    )

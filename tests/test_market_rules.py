"""Boundary tests for market business rules, with hand-calculated expected results."""

import pytest

from lodgelens.plans.dashboard import market_rollup
from lodgelens.plans.drift import compute_value_drift
from lodgelens.plans.facts import FACT_BUILDERS
from lodgelens.plans.listings import clean_listings
from lodgelens.plans.marts import build_mart
from lodgelens.plans.neighbours import count_competitors
from lodgelens.plans.permits import PERMIT_STATUSES, compute_permit_compliance
from lodgelens.plans.prices import price_index
from lodgelens.schemas import (
    ENTIRE_HOME,
    FACT_SCHEMAS,
    SILVER_SCHEMA,
    create_empty_df,
    create_small_df,
)
from tests.builders import JUNE, MARCH, make_arrow_table, make_input_df, record
from tests.comparison import assert_same_rows

NEIGHBORHOOD_MONTH_FACT = "fact_neighborhood_month"


def make_clean_listings(spark, rows):
    return clean_listings(make_input_df(spark, "listings_raw", rows))


def test_high_saturation_risk_requires_supply_strictly_above_and_demand_strictly_below_mean(
    spark,
):
    # The latest rows average 20 listings and 100 reviews. January 2025 must sort after December 2024.
    rows = [
        ("crowded and quiet", 2024, 12, 1, 999),
        ("crowded and quiet", 2025, 1, 25, 99),
        ("crowded", 2025, 1, 25, 100),
        ("crowded, demand unknown", 2025, 1, 25, None),
        ("average", 2025, 1, 20, 0),
        (None, 2020, 1, 5, 201),
    ]
    fact_rows = [("ashby", *row, 0.0, 0.0, 0.0, 1.0) for row in rows]
    risk_df = build_mart(
        "vw_saturation_risk",
        {
            NEIGHBORHOOD_MONTH_FACT: create_small_df(
                spark, fact_rows, FACT_SCHEMAS[NEIGHBORHOOD_MONTH_FACT]
            )
        },
    )
    assert dict(
        risk_df.select("neighbourhood_cleansed", "saturation_risk").collect()
    ) == {
        "crowded and quiet": "High Risk",
        "crowded": "Medium Risk",
        "crowded, demand unknown": "Medium Risk",
        "average": "Low Risk",
        None: "Low Risk",
    }


def test_concentration_risk_thresholds_are_exclusive(spark):
    risk_by_size = {
        10: "Low",
        11: "Medium",
        20: "Medium",
        21: "High",
        500: "High",
        None: "Low",
    }
    rows = [("ashby", str(size), 5, 100, 1.0, size) for size in risk_by_size]
    facts = {
        "fact_host_summary": create_small_df(
            spark, rows, FACT_SCHEMAS["fact_host_summary"]
        ),
        NEIGHBORHOOD_MONTH_FACT: create_empty_df(
            spark, FACT_SCHEMAS[NEIGHBORHOOD_MONTH_FACT]
        ),
    }
    risk_df = build_mart("vw_host_concentration", facts).select(
        "largest_host_size", "concentration_risk"
    )
    assert dict(risk_df.collect()) == risk_by_size


def test_review_totals_are_null_on_overflow(spark):
    row = {"city": "ashby", "snapshot_date": MARCH, "number_of_reviews": 2**63 - 1}
    silver_df = spark.createDataFrame(make_arrow_table([row, row], SILVER_SCHEMA))
    facts = {name: build(silver_df) for name, build in FACT_BUILDERS.items()}
    assert facts[NEIGHBORHOOD_MONTH_FACT].first().review_count is None
    assert build_mart("vw_price_supply_trends", facts).first().total_reviews is None


def test_rollup_counts_distinct_ids_and_keeps_groups_with_only_null_ids(spark):
    columns = ("city", "neighbourhood_cleansed", "room_type", "listing_id", "host_id")
    columns += ("estimated_revenue_l365d",)
    listings = [
        ("ashby", "Quay", "Room", 1, 1, 10.0),
        ("ashby", "Quay", "Room", 1, 1, 10.0),
        ("ashby", "Quay", None, 2, 1, 40.0),
        ("ashby", None, "Room", None, None, None),
        ("birkmoor", "Quay", "Room", 1, 2, 100.0),
    ]
    rows = [dict(zip(columns, listing), snapshot_date=MARCH) for listing in listings]
    rollup_df = market_rollup(
        spark.createDataFrame(make_arrow_table(rows, SILVER_SCHEMA))
    )
    assert_same_rows(
        rollup_df.drop("year", "month", "avg_occupancy"),
        [
            ("neighbourhood", False, "ashby", "Quay", "Room", 2, 1, 1, 10.0),
            ("neighbourhood", False, "ashby", "Quay", None, 1, 1, 1, 40.0),
            ("neighbourhood", False, "ashby", None, "Room", 1, 0, 0, None),
            ("neighbourhood", False, "birkmoor", "Quay", "Room", 1, 1, 1, 100.0),
            ("neighbourhood", True, "ashby", "Quay", None, 3, 2, 1, 20.0),
            ("neighbourhood", True, "ashby", None, None, 1, 0, 0, None),
            ("neighbourhood", True, "birkmoor", "Quay", None, 1, 1, 1, 100.0),
            ("city", False, "ashby", None, "Room", 3, 1, 1, 10.0),
            ("city", False, "ashby", None, None, 1, 1, 1, 40.0),
            ("city", False, "birkmoor", None, "Room", 1, 1, 1, 100.0),
            ("city", True, "ashby", None, None, 4, 2, 1, 20.0),
            ("city", True, "birkmoor", None, None, 1, 1, 1, 100.0),
            ("all", False, None, None, "Room", 4, 1, 2, 40.0),
            ("all", False, None, None, None, 1, 1, 1, 40.0),
            ("all", True, None, None, None, 5, 2, 2, 40.0),
        ],
    )


def test_price_index_ignores_expensive_new_listing(spark):
    rows = [
        record(1, price="$100.00"),
        record(1, price="$110.00", snapshot_date=JUNE),
        record(2, price="$11,000.00", snapshot_date=JUNE),
    ]
    index_df = price_index(make_clean_listings(spark, rows))
    actual_df = index_df.select("snapshot_date", "typical_price", "price_index")
    assert_same_rows(actual_df, [(MARCH, 100.0, 100.0), (JUNE, 1100.0, 110.0)])


def test_permit_counts_as_shared_only_across_distinct_hosts(spark):
    licences = [
        ("A-1", 1),
        ("A-1", 1),
        ("B-2", 1),
        (" b-2", 2),
        ("Exempt", 3),
        ("ask me", 3),
    ]
    rows = [
        record(i, license=text, host_id=host_id)
        for i, (text, host_id) in enumerate(licences)
    ]
    (result,) = compute_permit_compliance(
        make_clean_listings(spark, [*rows, record(9, minimum_nights=30)])
    ).collect()
    assert [result[status] for status in PERMIT_STATUSES] == [2, 2, 1, 0, 1]
    assert result.unlicensed_share == pytest.approx(1 / 6)


def test_price_index_excludes_listing_whose_room_type_changes(spark):
    entire_home = {"room_type": ENTIRE_HOME}
    rows = [
        record(1, price="$50.00"),
        record(1, **entire_home, price="$200.00", snapshot_date=JUNE),
    ]
    rows += [
        record(2, **entire_home, price="$90.00", snapshot_date=day)
        for day in (MARCH, JUNE)
    ]
    june_df = price_index(make_clean_listings(spark, rows)).filter(
        "month(snapshot_date) = 6"
    )
    actual_df = june_df.select("priced_listings", "matched_listings", "price_index")
    assert_same_rows(actual_df, [(2, 1, 100.0)])


def test_avg_nearby_occupancy_keeps_precision_with_extreme_outlier(spark):
    occupancy_by_id = {1: "6.01234E+17", 2: 30, 3: 20}
    rows = [
        record(i, estimated_occupancy_l365d=occupancy)
        for i, occupancy in occupancy_by_id.items()
    ]
    actual_df = count_competitors(make_clean_listings(spark, rows)).select(
        "listing_id", "avg_nearby_occupancy"
    )
    assert_same_rows(actual_df, [(1, 25.0), (2, 3.00617e17), (3, 3.00617e17)])


@pytest.mark.parametrize(
    "changes",
    [
        {"estimated_revenue_l365d": 50_000, "availability_365": None},
        {"price": None, "minimum_nights": 30},
        {"latitude": None, "longitude": -0.5},
    ],
)
def test_detects_drift_when_column_changes_unit_or_becomes_null(spark, changes):
    baseline = dict(
        estimated_revenue_l365d=500,
        availability_365=30,
        price="$80.00",
        minimum_nights=2,
    )
    rows = [record(1, **baseline), record(1, **baseline | changes, snapshot_date=JUNE)]
    drifted_df = compute_value_drift(make_input_df(spark, "listings_raw", rows)).filter(
        "drifted"
    )
    expected = [(name, float(value is None), 1.0) for name, value in changes.items()]
    assert_same_rows(drifted_df.select("column_name", "null_share", "shift"), expected)

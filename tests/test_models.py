"""Model tests on held-out data and degenerate inputs."""

from collections import Counter
from datetime import date
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from lodgelens.models import (
    delisting,
    forecast,
    income_effects,
    relisting,
    revenue,
    segments,
)
from lodgelens.plans.lifecycle import compute_churn
from lodgelens.plans.listings import clean_listings, deduplicate_listings
from lodgelens.queries import models
from lodgelens.queries.inputs import QueryInputs
from lodgelens.schemas import ENTIRE_HOME, FACT_SCHEMAS, SILVER_SCHEMA, create_small_df
from lodgelens.storage.scratch import checkpointed
from tests.builders import (
    JUNE,
    MARCH,
    SEPTEMBER,
    make_arrow_table,
    make_input_df,
    record,
)
from tests.comparison import assert_same_rows

# Synthetic edits: a new host takes over a home and changes its identifying attributes.
EDITS = {
    "listing_name": "concat(listing_name, ' - renovated!')",
    "description": "concat('New! ', description)",
    "host_id": "abs(xxhash64(listing_id))",
    "accommodates": "accommodates + int(listing_id % 2)",
    "license": "NULL",
}


def test_forecast_error_and_interval_coverage_on_holdout_month(spark, sample_tables):
    fact_name = "fact_neighborhood_month"
    fact_rows = (
        QueryInputs(spark, str(sample_tables / "sf0.1")).fact(fact_name).collect()
    )
    holdout_month = max(row[2:4] for row in fact_rows)
    history_df = create_small_df(
        spark,
        [row for row in fact_rows if row[2:4] < holdout_month],
        FACT_SCHEMAS[fact_name],
    )
    actual_counts = Counter(
        {row[:2]: row.listing_count for row in fact_rows if row[2:4] == holdout_month}
    )
    forecasts = [
        (row, actual_counts[row[:2]])
        for row in forecast.forecast_supply(history_df).collect()
    ]

    coverage = fmean(
        row.listing_count_low <= n <= row.listing_count_high for row, n in forecasts
    )
    mse = fmean((row.forecast_listing_count - n) ** 2 for row, n in forecasts)
    assert 0.7 <= coverage <= 0.9
    assert mse <= fmean((row.last_listing_count - n) ** 2 for row, n in forecasts)

    actual_occupancy = {
        row[:2]: row.avg_estimated_occupancy
        for row in fact_rows
        if row[2:4] == holdout_month
    }
    occupancy_pairs = [(row, actual_occupancy.get(row[:2])) for row, _ in forecasts]
    occupancy_pairs = [
        (row, n) for row, n in occupancy_pairs if None not in (n, row.last_occupancy)
    ]
    mse = fmean((row.forecast_occupancy - n) ** 2 for row, n in occupancy_pairs)
    assert (
        0.7
        <= fmean(
            row.occupancy_low <= n <= row.occupancy_high for row, n in occupancy_pairs
        )
        <= 0.9
    )
    assert mse <= fmean((row.last_occupancy - n) ** 2 for row, n in occupancy_pairs)


@pytest.mark.parametrize("edits", [{}, EDITS], ids=["unchanged", "edited"])
def test_relistings_are_matched_to_previous_ids(spark, sample_tables, edits):
    # Simulate relistings by negating the IDs of some listings from June onward.
    clean_df = QueryInputs(spark, str(sample_tables / "sf0.01")).clean()
    is_relisted = (F.xxhash64("listing_id") % 5 == 0) & (F.col("snapshot_date") >= JUNE)
    changes = {"listing_id": "-listing_id", "latitude": "latitude - 0.0005", **edits}
    modified_df = clean_df.withColumns(
        {
            name: F.when(is_relisted, F.expr(expr)).otherwise(F.col(name))
            for name, expr in changes.items()
        }
    )
    keys = set(modified_df.select("city", "listing_id").dropna().collect())
    relisted_keys = {
        (city, new_id)
        for city, new_id in keys
        if new_id < 0 and (city, -new_id) in keys
    }
    matches = relisting.match_relistings(modified_df).collect()
    is_correct = [
        row.previous_listing_id == -row.listing_id
        for row in matches
        if row[:2] in relisted_keys
    ]
    assert len(relisted_keys) > 100
    assert sum(is_correct) >= 0.9 * len(relisted_keys)
    assert fmean(is_correct) >= 0.98


def test_relisting_chain_shares_home_id_and_ambiguous_flats_stay_unmatched(spark):
    home = {
        "listing_name": "Blue attic",
        "description": "Five minutes from the old mill.",
    }
    flat = {"listing_name": "Studio", "description": "In the tower.", "latitude": 0.7}
    rows = [
        record(3, **home),
        record(2, **home, snapshot_date=JUNE),
        record(1, **home, snapshot_date=SEPTEMBER),
        record(4, **home, snapshot_date=JUNE, latitude=0.6),
        record(10, **flat),
        record(11, **flat),
        record(12, **flat, snapshot_date=JUNE),
    ]
    clean_df = clean_listings(make_input_df(spark, "listings_raw", rows))
    matches_df = checkpointed(relisting.match_relistings(clean_df))
    links_df = matches_df.select("listing_id", "previous_listing_id", "home_id")
    assert_same_rows(links_df, [(2, 3, 3), (1, 2, 3)])
    home_churn_df = compute_churn(
        relisting.remap_to_home_ids(deduplicate_listings(clean_df), matches_df)
    )
    assert_same_rows(
        home_churn_df.select("kept", "new_listings"), [(0, 3), (1, 2), (1, 0)]
    )


def test_colocated_flats_are_disambiguated_by_description(spark):
    def make_flat(number: int, listing_id: int, **overrides) -> dict:
        text = f"Bright flat with a lift and a view of the quay, behind door {number} of the tower."
        return record(listing_id, listing_name="Studio", description=text, **overrides)

    rows = [make_flat(n, n) for n in range(60)]
    rows += [make_flat(n, 100 + n, snapshot_date=JUNE) for n in range(60)]
    matches_df = relisting.match_relistings(
        clean_listings(make_input_df(spark, "listings_raw", rows))
    )
    expected = [(100 + n, n) for n in range(60)]
    assert_same_rows(matches_df.select("listing_id", "previous_listing_id"), expected)


def test_relisting_falls_back_to_second_best_match_on_conflict(spark):
    prefix = "Five minutes from the old mill"
    suffixes = {
        1: " and the lake",
        2: " by bike or on foot",
        3: " and the lake",
        4: " and the sea",
    }
    rows = [
        record(
            n,
            listing_name="Attic",
            description=prefix + suffix,
            snapshot_date=[MARCH, JUNE][n > 2],
        )
        for n, suffix in suffixes.items()
    ]
    matches_df = relisting.match_relistings(
        clean_listings(make_input_df(spark, "listings_raw", rows))
    )
    assert_same_rows(
        matches_df.select("listing_id", "previous_listing_id"), [(3, 1), (4, 2)]
    )


def test_revenue_model_learns_per_city_baseline(spark, folder):
    revenue_by_city = {f"city {n}": 1000 * 1.1**n for n in range(40)}
    rows = [
        record(1, city=city, estimated_revenue_l365d=amount)
        for city, amount in revenue_by_city.items()
    ]
    raw_df = make_input_df(spark, "listings_raw", [*rows, record(1, city="unseen")])
    listings_df = revenue.with_split(clean_listings(raw_df))
    revenue.train(listings_df, folder / "model")
    scored_df = revenue.score(listings_df, folder / "model")
    predictions = dict(scored_df.select("city", "predicted_revenue").collect())
    assert (
        min(revenue_by_city.values())
        < predictions.pop("unseen")
        < max(revenue_by_city.values())
    )
    assert predictions == pytest.approx(revenue_by_city, rel=0.01)


def test_saved_evaluations_report_holdout_mae_and_auc(spark, sample_tables, folder):
    data_dir = str(sample_tables / "sf0.01")
    rows = models.revenue_model(spark, data_dir, folder.path).collect()
    train_median = median(
        row.actual_revenue for row in rows if row.data_split == "train"
    )
    test_rows = [row for row in rows if row.data_split == "test"]
    assert tuple(
        spark.read.parquet(f"{folder.path}/revenue_model/evaluation").first()
    ) == (
        len(test_rows),
        pytest.approx(
            fmean(abs(row.actual_revenue - row.predicted_revenue) for row in test_rows)
        ),
        pytest.approx(
            fmean(abs(row.actual_revenue - train_median) for row in test_rows), rel=0.01
        ),
    )

    test_rows = (
        models.delisting_model(spark, data_dir, folder.path)
        .filter("data_split = 'test'")
        .collect()
    )
    neg_scores, pos_scores = (
        [row.departure_risk for row in test_rows if row.departed == label]
        for label in (0, 1)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    report = spark.read.parquet(f"{folder.path}/delisting_model/evaluation").first()
    assert tuple(report) == (len(test_rows), pytest.approx(auc, abs=0.002))


def test_delisting_model_has_no_temporal_leakage(spark, sample_tables, folder):
    observations_df = checkpointed(
        QueryInputs(spark, str(sample_tables / "sf0.001")).observations()
    )
    outcomes_df = delisting.with_outcomes(observations_df)
    latest_subset_df = outcomes_df.filter(
        "data_split = 'unlabelled' AND listing_id % 2 = 0"
    )
    key_cols = ["city", "snapshot_date", "listing_id"]

    def train_and_score_before_june(train_df, scoring_df) -> list:
        delisting.train(delisting.with_outcomes(train_df), folder / "model")
        risk_df = delisting.score(delisting.with_outcomes(scoring_df), folder / "model")
        early_rows = (
            risk_df.filter(F.col("snapshot_date") < JUNE).orderBy(key_cols).collect()
        )
        return [row.departure_risk for row in early_rows]

    # An observation's risk score must not depend on held-out labels or later snapshots.
    history_df = observations_df.filter(F.col("snapshot_date") < JUNE)
    masked_scores = train_and_score_before_june(
        observations_df.join(latest_subset_df, key_cols, "left_anti"), history_df
    )
    assert masked_scores == pytest.approx(
        train_and_score_before_june(observations_df, observations_df), rel=1e-6
    )


def test_holdout_revenue_does_not_leak_into_training(spark, sample_tables, folder):
    current_df = QueryInputs(spark, str(sample_tables / "sf0.001")).current()
    listings_df = checkpointed(revenue.with_split(current_df))
    inflated_revenue = F.expr("actual_revenue * if(data_split = 'test', 1000, 1)")
    predictions = []
    for df in (listings_df, listings_df.withColumn("actual_revenue", inflated_revenue)):
        assert revenue.train(df, folder / "model")
        scored_df = revenue.score(df, folder / "model")
        predictions.append(
            scored_df.select("city", "listing_id", "predicted_revenue").collect()
        )
    assert_same_rows(*predictions)


@pytest.mark.parametrize("different", [1, 3, 5])
def test_assigns_one_segment_per_distinct_feature_vector(spark, folder, different):
    rows = [
        ("ashby", str(i), 2025, 3, min(i, different - 1), 0, 0.1, 0.1, 0.1, 0.1)
        for i in range(60)
    ]
    latest_df = create_small_df(spark, rows, FACT_SCHEMAS["fact_neighborhood_month"])
    assignments = segments.segment_neighbourhoods(latest_df, folder).collect()
    assert {row.segment for row in assignments} == set(range(different))
    assert {row.distance for row in assignments} == {0}
    assert spark.read.parquet(folder.path).count() == len(segments.FEATURES)


def test_undefined_statistics_are_null(spark):
    def make_listing(city, income, guests, is_entire_home, occupancy):
        return {
            "city": city,
            "snapshot_date": date(2025, 3, 1),
            "median_income": income,
            "accommodates": guests,
            "room_type": ENTIRE_HOME if is_entire_home else "Private room",
            "estimated_occupancy_l365d": occupancy,
        }

    rows = [make_listing("single", 1e4, 2, True, 5)]
    rows += [make_listing("collinear", 33_333 * i, i, i % 2, 10 * i) for i in range(9)]
    rows += [make_listing("constant", 1e4 * i * i, i, i % 2, 0.1) for i in range(9)]
    silver_df = spark.createDataFrame(make_arrow_table(rows, SILVER_SCHEMA))
    assert_same_rows(
        income_effects.occupancy_regression(silver_df).drop("row_count"),
        [
            ("single", *[None] * 5),
            ("collinear", *[None] * 5),
            ("constant", 0.1, *[0.0] * 3, None),
        ],
    )
    assert_same_rows(
        income_effects.income_correlations(silver_df).select(
            "city", "corr_occupancy", "corr_revenue"
        ),
        [("single", None, None), ("collinear", 1.0, None), ("constant", None, None)],
    )

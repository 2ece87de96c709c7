from dataclasses import replace

import pytest

from lodgelens.jobs import publish
from lodgelens.jobs.full_refresh import STEPS, FullRefresh
from lodgelens.jobs.lake import Lake
from lodgelens.schemas import FACT_SCHEMAS
from lodgelens.storage.warehouse import Warehouse
from tests.builders import JUNE, make_input_df, record, make_two_tract_geography
from tests.comparison import assert_same_rows, get_parquet_mtimes


@pytest.fixture
def refresh(spark, folder) -> FullRefresh:
    raw_df = make_input_df(
        spark, "listings_raw", [record(1), record(1), record(2, longitude=1.5)]
    )
    return FullRefresh(
        lambda: (raw_df, make_two_tract_geography(spark)),
        Lake(folder),
        Warehouse.open(folder / "warehouse"),
    )


def test_gold_failure_publishes_nothing_and_rerun_resumes_from_gold(
    spark, refresh, monkeypatch
):
    original_build_fact = Lake.build_fact
    attempts = []

    def failing_build_fact(lake, name):
        original_build_fact(lake, name)
        if name == "fact_listing_summary":
            attempts.append(name)
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Lake, "build_fact", failing_build_fact)
        refresh.run()
    assert len(attempts) == 2
    assert not any(refresh.warehouse.has(name) for name in FACT_SCHEMAS)

    silver_mtimes = get_parquet_mtimes(refresh.lake.silver.folder)
    assert refresh.run() == [*FACT_SCHEMAS, "publish"]
    assert refresh.run() == []
    assert get_parquet_mtimes(refresh.lake.silver.folder) == silver_mtimes
    counts = refresh.rows_per_city(make_two_tract_geography(spark).cities)
    assert_same_rows(counts, [("ashby", 3, 1, 1, 3), ("birkmoor", 0, 0, 0, 0)])


def test_partial_gold_run_does_not_mark_stage_complete(refresh):
    assert refresh.run(stop_after="fact_neighborhood_month") == list(STEPS[:2])
    assert refresh.record.names() == ["silver"]


def test_step_is_retried_after_transient_failure(refresh):
    pending_errors = [OSError("storage is away")]

    def flaky_read_sources():
        if pending_errors:
            raise pending_errors.pop()
        return refresh.read_sources()

    assert replace(refresh, read_sources=flaky_read_sources).run(
        stop_after="silver"
    ) == ["silver"]
    assert refresh.lake.silver.read().count() == 3


def test_new_run_overwrites_silver_and_tables_backing_views(spark, refresh):
    assert refresh.run() == list(STEPS)
    for name in ("Hill", "Dale"):
        rows = [record(5, neighbourhood_cleansed=name, snapshot_date=JUNE)]
        raw_df = make_input_df(spark, "listings_raw", rows)
        FullRefresh(
            lambda: (raw_df, make_two_tract_geography(spark)),
            refresh.lake,
            refresh.warehouse,
        ).run()
        market_health_df = spark.sql(
            "SELECT neighbourhood_cleansed, median_income FROM vw_market_health"
        )
        assert market_health_df.collect() == [(name, 40_000)]


@pytest.mark.parametrize(
    "kept, error",
    [
        ("LISTING_ID = 2", "^FACT_LISTING_SUMMARY$"),
        ("isnull(raise_error('no room'))", "no room"),
    ],
)
def test_failed_publish_preserves_existing_tables(refresh, monkeypatch, kept, error):
    refresh.run()
    warehouse = refresh.warehouse
    original_stage_table = Warehouse.stage_table
    rows_before = {name: warehouse.read(name).collect() for name in FACT_SCHEMAS}

    def faulty_stage_table(self, name, df, partition_by):
        return original_stage_table(
            self, name, df.filter(kept if "LISTING" in name else "true"), partition_by
        )

    monkeypatch.setattr(Warehouse, "stage_table", faulty_stage_table)
    with pytest.raises(Exception, match=error):
        publish.publish_gold(refresh.lake, warehouse)
    assert {
        name: warehouse.read(name).collect() for name in FACT_SCHEMAS
    } == rows_before


def test_city_tables_are_unioned_by_column_name(spark, refresh):
    name = "fact_neighborhood_month"
    warehouse = refresh.warehouse
    cities = make_two_tract_geography(spark).cities
    refresh.run(stop_after=name)
    fact_df = refresh.lake.fact(name).read()
    publish.publish_by_city(warehouse, name, fact_df, cities)
    city_df = warehouse.read("FACT_NEIGHBORHOOD_ASH")
    assert "city" not in city_df.columns
    warehouse.replace_table(
        "FACT_NEIGHBORHOOD_BM", city_df.select(*reversed(city_df.columns))
    )
    (row,) = fact_df.collect()
    combined_df = publish.combine_cities(warehouse, name, cities)
    assert_same_rows(combined_df, [("ASH", *row[1:]), ("BM", *row[1:])])

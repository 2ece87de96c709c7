"""Test that incremental merges match a full rebuild and are order-independent and idempotent."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lodgelens.jobs import deliveries, listing_tables
from lodgelens.jobs.deliveries import apply_deliveries
from lodgelens.jobs.lake import Lake
from lodgelens.plans.facts import FACT_BUILDERS
from lodgelens.plans.listings import clean_listings, deduplicate_listings
from lodgelens.storage.folder import Folder
from tests.builders import (
    JUNE,
    MARCH,
    SEPTEMBER,
    make_input_df,
    record,
    make_two_tract_geography,
)
from tests.comparison import assert_same_rows, get_parquet_mtimes

LOADED_RECORDS = [record(1), record(2, snapshot_date=JUNE), record(3, city="birkmoor")]


def test_deliveries_rewrite_only_affected_partitions(spark, folder):
    lake = Lake(folder)
    geography = make_two_tract_geography(spark).indexed()
    initial_rows = [
        record(1, neighbourhood_cleansed="Vanishing"),
        record(2, snapshot_date=date(2025, 3, 20)),
        record(2, snapshot_date=JUNE, neighbourhood_cleansed=None),
        record(3, city="birkmoor"),
    ]
    lake.build_silver(make_input_df(spark, "listings_raw", initial_rows), geography)
    lake.build_gold()
    other_city_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(folder).items()
        if "birkmoor" in path
    }

    newer_rows = [
        record(4, delivery_id=2),
        record(5, delivery_id=2, neighbourhood_cleansed="New"),
    ]
    invalid_rows = [record(6, delivery_id=3, latitude="n/a")]
    apply_deliveries(
        lake,
        make_input_df(spark, "listing_deliveries", newer_rows + invalid_rows),
        geography,
    )
    assert sorted(row.listing_id for row in lake.silver.read().collect()) == [
        2,
        2,
        3,
        4,
        5,
    ]
    for name, fact_df in lake.read_gold().items():
        assert_same_rows(fact_df, FACT_BUILDERS[name](lake.silver.read()))
    host_summary = lake.fact("fact_host_summary")
    assert (
        host_summary.read().filter("city = 'birkmoor'").first().largest_host_size == 4
    )
    assert other_city_mtimes.items() <= get_parquet_mtimes(folder).items()

    mtimes_before = get_parquet_mtimes(lake.silver.folder) | get_parquet_mtimes(
        host_summary.folder
    )
    stale_rows = [record(7, delivery_id=1)]
    apply_deliveries(
        lake, make_input_df(spark, "listing_deliveries", stale_rows), geography
    )
    assert (
        get_parquet_mtimes(lake.silver.folder) | get_parquet_mtimes(host_summary.folder)
        == mtimes_before
    )


@pytest.fixture
def lake(spark, folder) -> Lake:
    lake = Lake(folder)
    lake.build_silver(
        make_input_df(spark, "listings_raw", LOADED_RECORDS),
        make_two_tract_geography(spark),
    )
    lake.build_gold()
    return lake


def deliver_to_silver(lake: Lake, *rows):
    spark = lake.folder.spark
    deliveries_df = make_input_df(spark, "listing_deliveries", rows)
    return deliveries.refresh_silver(
        lake, deliveries_df, make_two_tract_geography(spark)
    )


def test_only_months_in_latest_delivery_are_marked_refreshed(lake):
    for delivery_id, snapshot_date in enumerate([MARCH, JUNE]):
        snapshots = deliver_to_silver(
            lake, record(9, snapshot_date=snapshot_date, delivery_id=delivery_id)
        )
        months_df = deliveries.refresh_neighborhood_month(lake, snapshots)
        assert months_df.filter("refreshed").select("city", "month").collect() == [
            ("ashby", snapshot_date.month)
        ]


def test_host_merge_reads_only_delivered_snapshots_and_recovers_from_interruptions(
    lake, monkeypatch
):
    host_summary = lake.fact("fact_host_summary")
    original_move_to = Folder.move_to
    rows_before = host_summary.read().collect()
    snapshots = deliver_to_silver(lake, *(record(n, delivery_id=1) for n in (7, 8, 8)))
    rebuilt_rows = FACT_BUILDERS["fact_host_summary"](lake.silver.read()).collect()
    # Deliberately corrupt the other snapshots' files so that reading any of them fails the test.
    for path in get_parquet_mtimes(lake.silver.folder):
        if f"city=ashby/snapshot_date={MARCH}" not in path:
            Path(path).write_bytes(b"not Parquet")

    for failing_suffix in ("/fact_host_summary", "/staged"):

        def failing_move_to(source, target):
            if source.path.endswith(failing_suffix):
                raise InterruptedError
            original_move_to(source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move_to", failing_move_to)
            deliveries.refresh_host_summary(lake, snapshots)
        assert_same_rows(host_summary.read(), rows_before)
    merged_df = deliveries.refresh_host_summary(lake, snapshots)
    assert_same_rows(host_summary.read(), rebuilt_rows)
    host_sizes_df = merged_df.select("largest_host_size", "previous_largest_host_size")
    assert_same_rows(host_sizes_df, [(4, 3), (4, 3)])


def test_upsert_of_late_arriving_record_updates_only_first_seen(spark, folder):
    table = listing_tables.current_table(folder)
    updates = [
        record(1, snapshot_date=JUNE, delivery_id=1, host_id=10),
        record(1, snapshot_date=JUNE, delivery_id=2, host_id=None),
        record(1, snapshot_date=MARCH, delivery_id=3, host_id=30),
    ]
    for update in [*updates, updates[0]]:
        deliveries_df = make_input_df(spark, "listing_deliveries", [update])
        listing_tables.upsert_current(table, clean_listings(deliveries_df))
    current_df = table.read().select(
        "snapshot_date", "delivery_id", "host_id", "first_seen"
    )
    assert current_df.collect() == [(JUNE, 2, None, MARCH)]


def test_late_snapshot_splits_scd2_version_and_merge_is_idempotent(spark, folder):
    table = listing_tables.history_table(folder)
    late_rows = [record(1, snapshot_date=JUNE, host_id=None)]
    for rows in (
        [record(1), record(1, snapshot_date=SEPTEMBER), record(2)],
        late_rows,
        late_rows,
    ):
        listings_df = deduplicate_listings(
            clean_listings(make_input_df(spark, "listings_raw", rows))
        )
        listing_tables.merge_history(table, listings_df)
    assert_same_rows(
        table.read().select(
            "listing_id", "version", "host_id", "valid_from", "valid_to"
        ),
        [
            (1, 1, 1, MARCH, JUNE),
            (1, 2, None, JUNE, SEPTEMBER),
            (1, 3, 1, SEPTEMBER, None),
            (2, 1, 1, MARCH, None),
        ],
    )

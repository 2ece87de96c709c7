"""Tests for shuffles in the layer-writing jobs, and that partitioning does not change results."""

import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from lodgelens.jobs import deliveries
from lodgelens.jobs.lake import Lake
from lodgelens.operators import shards
from lodgelens.plans import facts
from lodgelens.plans.listings import clean_listings
from lodgelens.plans.silver import Geography, enrich_listings
from lodgelens.schemas import SILVER_SCHEMA
from lodgelens.storage.keyed_table import KeyedTable
from lodgelens.storage.parquet import ParquetTable
from tests.builders import (
    JUNE,
    make_input_df,
    polygon_wkt,
    record,
    make_square,
    make_two_tract_geography,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def shuffles_of(configure, capsys):
    """Disable auto-broadcast and return a function listing the columns of each shuffle in a plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_columns(df) -> list[list[str]]:
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrame passed to the writer for each Parquet table write."""
    original_arranged = ParquetTable.arranged
    written_dfs = []

    def spy_arranged(*args):
        written_dfs.append(original_arranged(*args))
        return written_dfs[-1]

    monkeypatch.setattr(ParquetTable, "arranged", spy_arranged)
    return written_dfs


def make_square_geography(spark, squares) -> Geography:
    shapes = [
        {
            "geoid": f"01001{tract_number:04}00",
            "shape_set": "state",
            "geometry_wkt": polygon_wkt(ring),
        }
        for tract_number, ring in enumerate(squares, start=1)
    ]
    return replace(
        make_two_tract_geography(spark),
        shapes=make_input_df(spark, "tract_shapes", shapes),
    )


def test_listings_are_shuffled_once_from_raw_to_gold(
    spark, folder, written, shuffles_of
):
    lake = Lake(folder)
    geography = make_two_tract_geography(spark)
    rows = [record(1, delivery_id=1)]
    geography = replace(geography, cities=F.broadcast(geography.cities)).indexed()
    lake.rebuild_silver(make_input_df(spark, "listings_raw", rows), geography)
    deliveries.refresh_silver(
        lake, make_input_df(spark, "listing_deliveries", rows), geography
    )
    lake.build_fact("fact_listing_summary")
    shuffle_counts = [
        sum("listing_id" in columns for columns in shuffles_of(df)) for df in written
    ]
    assert shuffle_counts == [1, 1, 0]


def test_silver_matches_plain_join_for_edge_case_records(spark, folder, monkeypatch):
    monkeypatch.setattr(shards, "FEW_ROWS", 1)
    overlapping_geography = make_square_geography(
        spark, [make_square(0, 0, 1), make_square(0.75, 0, 1)]
    ).indexed()
    edge_case_rows = [
        record(1),
        record(1),
        record(1, snapshot_date=JUNE, longitude=0.8),
        record(None, host_id=None, neighbourhood_cleansed=None),
        record(2, latitude=0),
        record(3, latitude=90, longitude=-180),
        record(4, latitude=None),
        record(5, city="birkmoor", longitude=1.5),
        record(6, city="unlisted"),
        record(7, city=None),
    ]
    lake = Lake(folder)
    for rows, expected_count in ((edge_case_rows, 8), ([], 0)):
        raw_df = make_input_df(spark, "listings_raw", rows)
        lake.rebuild_silver(raw_df, overlapping_geography)
        expected = (
            enrich_listings(clean_listings(raw_df), overlapping_geography)
            .select(*SILVER_SCHEMA)
            .collect()
        )
        assert len(expected) == expected_count
        assert_same_rows(lake.silver.read().select(*SILVER_SCHEMA), expected)


def test_enrichment_partitions_by_city_and_splits_skewed_cell(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"})
    points_df = spark.range(0, 450_000, numPartitions=4).selectExpr(
        "if(id % 4 = 1, 'birkmoor', 'ashby') AS city",
        "0.1D + rand(1) * if(id % 3 = 0, 0.001, 7) AS longitude",
        "0.1D + rand(2) * if(id % 3 = 0, 0.001, 7) AS latitude",
    )
    geography = make_square_geography(
        spark, [make_square(x, y, 1) for x, y in product(range(8), repeat=2)]
    )
    enriched_df = enrich_listings(points_df, geography, by_city=True).withColumn(
        "task", F.spark_partition_id()
    )
    task_city_counts = (
        enriched_df.groupBy("task", "city")
        .agg(F.count("tract_geoid").alias("placed"))
        .collect()
    )
    task_ids = {row.task for row in task_city_counts}
    assert sum(row.placed for row in task_city_counts) == 450_000
    assert len(task_ids) > 10 and len(task_city_counts) <= len(task_ids) + 1
    assert max(row.placed for row in task_city_counts) < 450_000 / 6


def test_host_merge_joins_only_changed_counts(spark, folder, shuffles_of, monkeypatch):
    lake = Lake(folder)
    geography = make_two_tract_geography(spark).indexed()
    null_key_row = record(None, host_id=None, neighbourhood_cleansed=None)
    deleted_row = record(4, neighbourhood_cleansed="Vanishing")
    initial_rows = [
        record(1),
        record(2, snapshot_date=JUNE),
        record(3, city="birkmoor"),
        deleted_row,
        null_key_row,
    ]
    lake.rebuild_silver(make_input_df(spark, "listings_raw", initial_rows), geography)
    lake.build_fact("fact_host_summary")
    delivery_rows = [
        row | {"delivery_id": 1}
        for row in (record(1), record(5), record(5), null_key_row, null_key_row)
    ]
    delivery_df = make_input_df(spark, "listing_deliveries", delivery_rows)
    snapshots = deliveries.refresh_silver(lake, delivery_df, geography)
    original_merge = KeyedTable.merge
    original_summarise = facts.summarise_hosts
    merge_input_ids = []
    shuffles = []

    def spy_merge(table, *dfs):
        merge_input_ids.append([{row.listing_id for row in df.collect()} for df in dfs])
        original_merge(table, *dfs)

    def spy_summarise_hosts(counts_df):
        shuffles.append(shuffles_of(counts_df))
        return original_summarise(counts_df)

    monkeypatch.setattr(KeyedTable, "merge", spy_merge)
    monkeypatch.setattr(facts, "summarise_hosts", spy_summarise_hosts)
    expected_counts = facts.host_rows(lake.silver.read()).collect()
    expected_summary = facts.host_summary(lake.silver.read()).collect()
    for _ in range(2):
        deliveries.refresh_host_summary(lake, snapshots)
        assert_same_rows(lake.host_rows.read(), expected_counts)
        assert_same_rows(lake.fact("fact_host_summary").read(), expected_summary)
    assert merge_input_ids == [[{4, None}, {5, None}], [set(), set()]]
    assert shuffles[0] == []


def test_shuffles_only_tracts_in_tiles_with_same_city_listings(spark, monkeypatch):
    # The first tract spans four tiles; the second is far from every listing.
    geography = make_square_geography(
        spark, [make_square(0.2, 0.2, 0.1), make_square(5.1, 5.1, 0.1)]
    )
    coordinates = [(0.25, 0.25), (0.25, 0.25), (0.22, 0.28), (-40, -40), (None, None)]
    rows = [record(1, longitude=x, latitude=y) for x, y in coordinates]
    original_deal = shards.Shards.deal
    shuffle_inputs = []

    def spy_deal(layout, df, key):
        shuffle_inputs.append(df)
        return original_deal(layout, df, key)

    monkeypatch.setattr(shards.Shards, "deal", spy_deal)
    cleaned_df = clean_listings(make_input_df(spark, "listings_raw", rows))
    enriched_df = enrich_listings(cleaned_df, geography, by_city=True)
    assert_same_rows(
        enriched_df.select("tract_geoid"), [("01001000100",)] * 3 + [(None,)]
    )
    _, slabs_df = shuffle_inputs
    assert slabs_df.select("city", "tract_geoid").distinct().collect() == [
        ("ashby", "01001000100")
    ]

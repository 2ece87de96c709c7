"""Physical plan checks for performance regressions that would go unnoticed on small data."""

import re

import pytest

from lodgelens.jobs import publish
from lodgelens.operators.joins import top_n_per_group
from lodgelens.plans.dashboard import market_rollup
from lodgelens.plans.facts import neighborhood_month
from lodgelens.plans.marts import MARTS, build_mart
from lodgelens.queries.catalog import QUERIES
from lodgelens.queries.inputs import QueryInputs
from lodgelens.schemas import FACT_SCHEMAS, SILVER_SCHEMA
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import ParquetTable
from lodgelens.storage.warehouse import Warehouse


@pytest.fixture
def inputs(spark, sample_tables) -> QueryInputs:
    return QueryInputs(spark, str(sample_tables / "sf0.001"))


@pytest.fixture
def facts(folder):
    return {
        name: ParquetTable(folder, schema).read()
        for name, schema in FACT_SCHEMAS.items()
    }


@pytest.fixture(scope="module")
def published(spark, sample_tables, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse.open(Folder(spark, str(tmp_path_factory.mktemp("published"))))
    for name, df in (
        QueryInputs(spark, str(sample_tables / "sf0.001")).facts(*FACT_SCHEMAS).items()
    ):
        publish.publish_fact(warehouse, name, df)
    publish.create_marts(warehouse)
    return warehouse


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures the physical plan with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_enrichment_uses_only_equi_joins_and_no_python_udfs(inputs, plan_of):
    assert not re.search(
        "NestedLoop|Cartesian|Python|InArrow", plan_of(inputs.silver())
    )


def test_fact_scan_prunes_description_column(inputs, plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(neighborhood_month(inputs.silver())))
    )
    assert "latitude" in read_schemas and "description" not in read_schemas


def test_latest_snapshot_filter_is_pushed_down(inputs, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(snapshot_date", plan_of(inputs.current())
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(inputs, plan_of):
    top_n_df = top_n_per_group(inputs.clean(), ["city"], ["listing_id"], 5)
    assert re.search("WindowGroupLimit .* Partial", plan_of(top_n_df))


@pytest.mark.parametrize("name", MARTS)
def test_mart_does_not_rank_entire_city_in_single_task(facts, plan_of, name):
    plan = plan_of(build_mart(name, facts))
    assert not re.search(r"NestedLoop|Cartesian|\bntile\(", plan)
    city_windows = re.findall(r"row_number\(\) windowspecdefinition\(city", plan)
    assert len(city_windows) == len(
        re.findall(r"WindowGroupLimit \[city.* Partial", plan)
    )


@pytest.mark.parametrize("name", MARTS)
def test_city_filter_is_pushed_down_to_every_scan(published, plan_of, name):
    scans = re.findall(
        "FileScan .*", plan_of(published.read(name).filter("city = 'ashby'"))
    )
    assert scans
    for scan in scans:
        filter_type = (
            "DataFilters" if "fact_host_summary" in scan else "PartitionFilters"
        )
        assert re.search(rf"{filter_type}: [^]]*CITY#\d+ = ashby", scan)


def test_room_type_mart_scans_listings_once(published, plan_of):
    df = published.read("vw_roomtype_by_income")
    df.collect()
    final_plan = plan_of(df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan \S+ \S*fact_listing_summary", final_plan)) == 1


def test_market_health_avoids_shuffle_when_tiers_are_not_selected(facts, plan_of):
    assert "Exchange" not in plan_of(
        build_mart("vw_market_health", facts).select("listing_count")
    )


def test_rollup_does_not_expand_ids_per_grouping_set(folder, plan_of):
    plan = plan_of(market_rollup(ParquetTable(folder, SILVER_SCHEMA).read()))
    for projections in re.findall(r"Expand \[(.*)\], \[", plan):
        assert (
            projections.count("listing_id#") <= 1 and projections.count("host_id#") <= 1
        )
    assert not re.search("Window|SinglePartition|NestedLoop|Cartesian", plan)


def test_rollup_does_not_recompute_enrichment_per_level(inputs, plan_of):
    plan = plan_of(QUERIES["market_rollup"](inputs.spark, inputs.data_dir))
    assert len(re.findall("FileScan .*listings_raw", plan)) <= 1


def test_listings_are_never_shuffled_by_city_alone(inputs, plan_of):
    assert not re.search(
        r"hashpartitioning\((city|shape_set)#\d+, \d", plan_of(inputs.silver())
    )

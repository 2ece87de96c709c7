"""Queries that build and publish the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.jobs import publish
from lodgelens.jobs.concurrency import run_concurrently
from lodgelens.jobs.full_refresh import FullRefresh
from lodgelens.jobs.lake import Lake
from lodgelens.operators.joins import union_by_name
from lodgelens.plans.silver import Geography
from lodgelens.queries.inputs import QueryInputs
from lodgelens.schemas import FACT_SCHEMAS, SILVER_SCHEMA, SNAPSHOT_KEY
from lodgelens.sources.landing import land_listing_files, create_landing_folder
from lodgelens.sources.listing_csv import load_manifest_records
from lodgelens.storage.folder import Folder
from lodgelens.storage.scratch import resolve_output_folder
from lodgelens.storage.warehouse import Warehouse


def silver_listings_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw listings, enrich with tract and income, and write the partitioned silver table.

    One row per valid record and containing tract. Only the snapshots in the input are overwritten
    and returned, so the job is idempotent.
    """
    inputs = QueryInputs(spark, data_dir)
    lake = Lake(resolve_output_folder(spark, output_dir))
    return lake.build_silver(
        inputs.table("listings_raw"), inputs.geography()
    ).selectExpr(*SILVER_SCHEMA)


def silver_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver table from the CSV files of the snapshots in the manifest.

    The output matches ``silver_listings_enriched`` for the same records. Columns not in the schema
    are stored in the ``extra_columns`` map.
    """
    inputs = QueryInputs(spark, data_dir)
    lake = Lake(resolve_output_folder(spark, output_dir))
    raw_df = _load_manifest_file_records(inputs, lake.folder)
    return lake.build_silver(raw_df, inputs.geography()).selectExpr(*SILVER_SCHEMA)


def gold_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the three fact tables from the stored silver table and return their control totals.

    One row per fact table and city, computed from the written output so that the tables can be
    reconciled with each other.
    """
    inputs = QueryInputs(spark, data_dir)
    lake = Lake(resolve_output_folder(spark, output_dir))
    lake.rebuild_silver(inputs.table("listings_raw"), inputs.geography())
    lake.build_gold()
    return lake.control_totals()


def fact_neighborhood_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write supply, demand and income metrics per neighbourhood and month.

    Listing counts are distinct per month, while sums and averages include all rows. Partitioned by
    city and year.
    """
    return _write_fact(
        QueryInputs(spark, data_dir), "fact_neighborhood_month", output_dir
    )


def fact_host_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write host counts and portfolio sizes per neighbourhood.

    One row per city and neighbourhood across all snapshots. Portfolio size is a host's listing
    count across the whole market.
    """
    return _write_fact(QueryInputs(spark, data_dir), "fact_host_summary", output_dir)


def fact_listing_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the analysis columns of every listing observation.

    One row per silver row, excluding free-text columns. Partitioned by city and year.
    """
    return _write_fact(QueryInputs(spark, data_dir), "fact_listing_summary", output_dir)


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the three gold datasets into catalog tables with upper-case names.

    Returns a load report with one row per table. The job fails if a table's row count does not
    match that of its source folder.
    """
    lake = Lake(resolve_output_folder(spark, output_dir))
    facts = QueryInputs(spark, data_dir).facts(*FACT_SCHEMAS)
    run_concurrently(spark, lambda name: lake.fact(name).replace(facts[name]), facts)
    return publish.publish_gold(
        lake, Warehouse.open(lake.folder / "warehouse", database)
    )


def fact_neighborhood_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a neighbourhood table per city and union them into one tagged with city codes.

    Returns ``FACT_NEIGHBORHOOD_ALL``. The per-city tables allow limiting a team's access to its
    own city.
    """
    return _combine_city_facts(
        QueryInputs(spark, data_dir), "fact_neighborhood_month", output_dir
    )


def fact_listing_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a listing table per city and union them into one tagged with city codes.

    Returns ``FACT_LISTING_ALL``, which has the same row count as the listing fact table.
    """
    return _combine_city_facts(
        QueryInputs(spark, data_dir), "fact_listing_summary", output_dir
    )


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the silver, gold, publish and mart steps for the snapshots in the manifest.

    Returns one row count per folder, table and view. Reads both ``listings_raw`` and the listing
    files. A failed step is retried once.
    """
    inputs = QueryInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def read_sources() -> tuple[DataFrame, Geography]:
        manifest_df = inputs.manifest()
        raw_df = inputs.table("listings_raw").join(
            manifest_df, list(SNAPSHOT_KEY), "left_semi"
        )
        return (
            union_by_name([raw_df, _load_manifest_file_records(inputs, folder)]),
            inputs.geography(),
        )

    warehouse = Warehouse.open(folder / "warehouse", database)
    refresh = FullRefresh(read_sources, Lake(folder), warehouse)
    refresh.run()
    return refresh.report()


def resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop after the first fact table, resume, and return row counts per city.

    The resumed run skips the completed silver table and rebuilds gold, so the counts match those
    of an uninterrupted run.
    """
    inputs = QueryInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    refresh = FullRefresh(
        lambda: (inputs.table("listings_raw"), inputs.geography()),
        Lake(folder),
        Warehouse.open(folder / "warehouse"),
    )
    refresh.run(stop_after="fact_neighborhood_month")
    refresh.run()
    return refresh.rows_per_city(inputs.table("city_sources"))


def _load_manifest_file_records(inputs: QueryInputs, folder: Folder) -> DataFrame:
    landing_folder = create_landing_folder(folder)
    land_listing_files(inputs.table("listing_files"), landing_folder)
    return load_manifest_records(landing_folder, inputs.table("snapshot_manifest"))


def _write_fact(inputs: QueryInputs, name: str, output_dir: str | None) -> DataFrame:
    fact_table = Lake(resolve_output_folder(inputs.spark, output_dir)).fact(name)
    fact_table.replace(inputs.fact(name))
    return fact_table.read()


def _combine_city_facts(
    inputs: QueryInputs, name: str, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.open(
        resolve_output_folder(inputs.spark, output_dir) / "warehouse"
    )
    cities_df = inputs.table("city_sources")
    publish.publish_by_city(warehouse, name, inputs.fact(name), cities_df)
    return publish.combine_cities(warehouse, name, cities_df)

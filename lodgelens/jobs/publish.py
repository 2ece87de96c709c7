"""Publish gold datasets for analysts as catalog tables, cross-city tables and mart views."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from lodgelens.functions.sql import literal, short_digest
from lodgelens.jobs.concurrency import run_concurrently
from lodgelens.jobs.lake import FACT_PARTITIONS, Lake
from lodgelens.operators.joins import union_by_name
from lodgelens.plans.marts import MARTS, render_mart_sql
from lodgelens.schemas import FACT_SCHEMAS, create_empty_df, create_small_df
from lodgelens.storage.parquet import ParquetTable
from lodgelens.storage.warehouse import Warehouse

# Table name prefixes for the facts that are also published per city.
CITY_TABLE_PREFIXES = {
    "fact_neighborhood_month": "FACT_NEIGHBORHOOD",
    "fact_listing_summary": "FACT_LISTING",
}

_LOAD_REPORT_SCHEMA = {
    "table_name": "string",
    "row_count": "bigint",
    "column_names": "string",
    "success": "boolean",
}


class RowCountMismatchError(RuntimeError):
    """Raised when a staged table's row count differs from its gold source."""


def publish_fact(warehouse: Warehouse, fact_name: str, df: DataFrame) -> None:
    """Create or replace a fact table with uppercase names and its source's partitioning."""
    _stage_fact(warehouse, fact_name, df)
    warehouse.promote(fact_name.upper())


def publish_gold(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Publish the three fact tables and return a load report.

    Tables are promoted only after all three are staged and their row counts validated. If a write
    fails or a count differs (``RowCountMismatchError``), readers still see the previous tables.
    """

    def stage_and_validate(name: str) -> tuple[str, int, str, bool]:
        source_df = lake.fact(name).read()
        staged_df = _stage_fact(warehouse, name, source_df)
        row_count = staged_df.count()
        return (
            name.upper(),
            row_count,
            ",".join(sorted(staged_df.columns)),
            row_count == source_df.count(),
        )

    load_results = run_concurrently(lake.folder.spark, stage_and_validate, FACT_SCHEMAS)
    if failed_tables := [name for name, *_, success in load_results if not success]:
        raise RowCountMismatchError(", ".join(failed_tables))
    for name in FACT_SCHEMAS:
        warehouse.promote(name.upper())
    return create_small_df(lake.folder.spark, load_results, _LOAD_REPORT_SCHEMA)


def create_marts(warehouse: Warehouse, names: Iterable[str] = MARTS) -> None:
    """Create or replace mart views over the published fact tables."""
    tables = {fact: warehouse.qualified(fact.upper()) for fact in FACT_SCHEMAS}
    spark = warehouse.folder.spark
    run_concurrently(
        spark,
        lambda name: warehouse.replace_view(name, render_mart_sql(name, tables)),
        names,
    )


def publish_by_city(
    warehouse: Warehouse, fact_name: str, fact_df: DataFrame, cities_df: DataFrame
) -> None:
    """Publish a ``<prefix>_<city code>`` table per city in one write, dropping the city column."""
    prefix = CITY_TABLE_PREFIXES[fact_name]
    table_by_city = {
        row.city: _city_table_name(prefix, row) for row in _collect_cities(cities_df)
    }
    map_entries = ", ".join(
        f"{literal(city)}, '{table}'" for city, table in table_by_city.items()
    )
    target_expr = f"cast(map({map_entries}) AS map<string, string>)[city]"
    with_target_df = fact_df.selectExpr("* EXCEPT (city)", f"{target_expr} AS target")
    schema = dict(fact_df.drop("city").dtypes)
    output_dir = warehouse.folder / f"{prefix.lower()}_by_city"
    ParquetTable(output_dir, schema, ["target"]).replace(
        with_target_df.filter("target IS NOT NULL")
    )
    run_concurrently(
        fact_df.sparkSession,
        lambda table: warehouse.register_table(
            table, schema, output_dir / f"target={table}"
        ),
        table_by_city.values(),
    )


def combine_cities(
    warehouse: Warehouse, fact_name: str, cities_df: DataFrame
) -> DataFrame:
    """Create or replace ``<prefix>_ALL`` as the union of the per-city tables, adding the city code.

    Columns are matched by name, so column order may differ between tables.
    """
    prefix = CITY_TABLE_PREFIXES[fact_name]
    empty_df = create_empty_df(warehouse.folder.spark, FACT_SCHEMAS[fact_name])
    city_dfs = [
        warehouse.read(_city_table_name(prefix, row)).selectExpr(
            f"{literal(row.city_code)} AS city", "*"
        )
        for row in _collect_cities(cities_df)
    ]
    warehouse.replace_table(
        f"{prefix}_ALL",
        union_by_name([empty_df, *city_dfs]),
        FACT_PARTITIONS[fact_name],
    )
    return warehouse.read(f"{prefix}_ALL").select(*FACT_SCHEMAS[fact_name])


def _stage_fact(warehouse: Warehouse, fact_name: str, df: DataFrame) -> DataFrame:
    partition_by = [column.upper() for column in FACT_PARTITIONS[fact_name]]
    df = df.toDF(*(column.upper() for column in df.columns))
    return warehouse.stage_table(fact_name.upper(), df, partition_by)


def _collect_cities(cities_df: DataFrame) -> list[Row]:
    """Collect the cities to the driver. They are configuration, with only one row per table."""
    return cities_df.select("city", "city_code").collect()


def _city_table_name(prefix: str, city: Row) -> str:
    """Build a city's table name, using a digest if its code is invalid or names another table."""
    code = city.city_code
    if not re.fullmatch("[A-Z0-9]+", code) or code in ("ALL", "MONTH", "SUMMARY"):
        code = f"CITY_{short_digest(city.city).upper()}"
    return f"{prefix}_{code}"

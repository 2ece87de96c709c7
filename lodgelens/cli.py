"""CLI for running individual stages from a scheduler, the full pipeline, or a single query."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from lodgelens.jobs import audit, deliveries, downloads, publish
from lodgelens.jobs.full_refresh import STEPS, FullRefresh
from lodgelens.jobs.lake import Lake
from lodgelens.queries.catalog import QUERIES
from lodgelens.schemas import INPUT_SCHEMAS, to_ddl
from lodgelens.session import build_session
from lodgelens.sources.bronze import (
    BronzeFolder,
    CityConfig,
    city_sources,
    parse_cities,
)
from lodgelens.storage.folder import Folder
from lodgelens.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Options = argparse.Namespace


def run(spark: SparkSession, options: Options) -> None:
    """Build silver, gold, the warehouse tables and the marts from a folder of downloads."""
    bronze = _get_bronze_folder(spark, options)
    refresh = FullRefresh(
        lambda: downloads.read_downloads(bronze),
        _get_lake(spark, options),
        _open_warehouse(spark, options),
        options.run_id or uuid.uuid4().hex,
        options.retry_delay,
    )
    refresh.run(options.stop_after)
    if options.stop_after == STEPS[-1]:
        refresh.report().show(truncate=False)


def silver(spark: SparkSession, options: Options) -> None:
    """Clean and enrich the configured snapshots, overwriting their silver partitions."""
    _get_lake(spark, options).build_silver(
        *downloads.read_downloads(_get_bronze_folder(spark, options))
    )


def gold(spark: SparkSession, options: Options) -> None:
    """Rebuild the three fact tables from the silver table."""
    lake = _get_lake(spark, options)
    lake.build_gold()
    lake.control_totals().orderBy("city", "fact_name").show(truncate=False)


def deliver(spark: SparkSession, options: Options) -> None:
    """Incrementally load new, late-arriving and corrected snapshots into silver and gold."""
    deliveries_df = spark.read.schema(
        to_ddl(INPUT_SCHEMAS["listing_deliveries"])
    ).parquet(options.records)
    geography = downloads.read_geography(_get_bronze_folder(spark, options))
    deliveries.apply_deliveries(_get_lake(spark, options), deliveries_df, geography)


def publish_all(spark: SparkSession, options: Options) -> None:
    """Publish the fact tables, per-city and cross-city tables, and marts to the catalog."""
    lake = _get_lake(spark, options)
    warehouse = _open_warehouse(spark, options)
    publish.publish_gold(lake, warehouse).drop("column_names").show(truncate=False)
    publish.create_marts(warehouse)
    cities_df = city_sources(spark, options.cities)
    for name in publish.CITY_TABLE_PREFIXES:
        publish.publish_by_city(warehouse, name, lake.fact(name).read(), cities_df)
        publish.combine_cities(warehouse, name, cities_df)


def check(spark: SparkSession, options: Options) -> int:
    """Run data quality checks on the fact tables. Exits with status 1 on integrity errors."""
    check_results = audit.audit_gold(_get_lake(spark, options))
    for name, df in check_results.items():
        print(name)
        df.show(truncate=False)
    errors = audit.get_integrity_errors(check_results)
    for error in errors:
        log.error(error)
    return 1 if errors else 0


def query(spark: SparkSession, options: Options) -> None:
    """Run one query over a folder of input tables, and show or save its result."""
    query_fn = QUERIES[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark,
        options.data,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    argument_specs = {
        "--bronze": dict(required=True, help="folder of raw downloads"),
        "--cities": dict(
            required=True, type=_read_cities, help="JSON file that lists the cities"
        ),
        "--lake": dict(required=True, help="folder of the silver and gold layers"),
        "--database": dict(help="catalog database for tables and views"),
        "--records": dict(required=True, help="Parquet table of delivered records"),
        "--run-id": dict(help="give the id of a stopped run to resume it"),
        "--stop-after": dict(choices=STEPS, default=STEPS[-1], help="last step to do"),
        "--retry-delay": dict(
            type=float, default=300, help="seconds before a step's second try"
        ),
        "name": dict(choices=QUERIES, metavar="NAME", help="see the command 'list'"),
        "--data": dict(required=True, help="folder of input tables"),
        "--output": dict(help="folder for the tables and models that the query stores"),
        "--save": dict(help="new folder for the result, as Parquet"),
    }
    parser = argparse.ArgumentParser(
        prog="lodgelens", description="Rental market analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, *flags: str) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])

    source_flags = ("--bronze", "--cities", "--lake")
    add_command(
        "run",
        run,
        *source_flags,
        "--database",
        "--run-id",
        "--stop-after",
        "--retry-delay",
    )
    add_command("silver", silver, *source_flags)
    add_command("gold", gold, "--lake")
    add_command("deliver", deliver, *source_flags, "--records")
    add_command("publish", publish_all, "--cities", "--lake", "--database")
    add_command("check", check, "--lake")
    add_command("query", query, "name", "--data", "--output", "--save")
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lodgelens").setLevel(logging.INFO)
    return (
        options.action(SparkSession.getActiveSession() or build_session(), options) or 0
    )


def _read_cities(path: str) -> list[CityConfig]:
    try:
        return parse_cities(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError, KeyError, TypeError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _get_bronze_folder(spark: SparkSession, options: Options) -> BronzeFolder:
    return BronzeFolder(Folder(spark, options.bronze), options.cities)


def _get_lake(spark: SparkSession, options: Options) -> Lake:
    return Lake(Folder(spark, options.lake))


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse.open(Folder(spark, options.lake) / "warehouse", options.database)

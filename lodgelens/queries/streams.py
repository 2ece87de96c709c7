"""Streaming jobs that replay a stored table in micro-batches, restarting during the replay.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes the
files added to the table since the last run.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgelens.jobs.lake import Lake
from lodgelens.plans.listings import clean_listings
from lodgelens.queries.inputs import QueryInputs
from lodgelens.schemas import FACT_SCHEMAS, NEIGHBOURHOOD_MONTH_KEY, SNAPSHOT_KEY
from lodgelens.storage.folder import Folder
from lodgelens.storage.keyed_table import KeyedTable
from lodgelens.storage.parquet import ParquetTable
from lodgelens.storage.scratch import resolve_output_folder
from lodgelens.streaming import running_totals
from lodgelens.streaming.enrichment import append_to_silver, maintain_neighborhood_month
from lodgelens.streaming.file_ingest import FileIngest
from lodgelens.streaming.replay import replay_table


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming CSV file into the bronze table exactly once and return the ingest log.

    One row per file, with status 'loaded', 'empty', or 'unlisted' (quarantined because its snapshot
    is not in the manifest).
    """
    inputs = QueryInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "file_ingest"
    ingest = FileIngest(folder, inputs.manifest())
    replay_table(
        inputs.stored("listing_files"),
        lambda files_df: [ingest.writer(files_df)],
        folder / "replay",
    )
    return ingest.ledger.read().drop("batch_id")


def stream_silver_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the stream of delivered records and append them to a silver table.

    All deliveries are retained, including superseded ones, and each record is written exactly once.
    """
    inputs = QueryInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "delivered"
    geography = inputs.geography().indexed()
    silver_table = Lake(folder).silver
    replay_table(
        inputs.stored("listing_deliveries"),
        lambda raw_df: [
            append_to_silver(raw_df, geography, silver_table, folder / "checkpoint")
        ],
        folder / "replay",
    )
    return silver_table.read().select(
        "delivery_id",
        *SNAPSHOT_KEY,
        "listing_id",
        "host_id",
        "neighbourhood_key",
        "latitude",
        "longitude",
        "number_of_reviews",
        "tract_geoid",
        "median_income",
    )


def stream_neighborhood_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the neighbourhood-month fact table from a stream of listing records.

    The final table matches ``fact_neighborhood_month`` regardless of how late records arrive.
    """
    inputs = QueryInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "neighborhood_month"
    geography = inputs.geography().indexed()
    fact_table = KeyedTable(
        folder / "table",
        FACT_SCHEMAS["fact_neighborhood_month"],
        NEIGHBOURHOOD_MONTH_KEY,
    )
    replay_table(
        inputs.stored("listings_raw"),
        lambda raw_df: maintain_neighborhood_month(
            raw_df, geography, fact_table, folder
        ),
        folder / "replay",
    )
    return fact_table.read()


def stream_listing_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track when each listing was seen and the reviews it gained, handling out-of-order records.

    One row per city and listing.
    """
    return _keep_current(
        QueryInputs(spark, data_dir).stored("listings_raw"),
        lambda raw_df: running_totals.aggregate_listing_state(clean_listings(raw_df)),
        running_totals.LISTING_KEY,
        resolve_output_folder(spark, output_dir) / "listing_state",
    )


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the volume and data quality of incoming deliveries in 15-minute windows.

    One row per delivery, city and window. Late records still count in their event-time window.
    """
    return _keep_current(
        QueryInputs(spark, data_dir).stored("listing_deliveries"),
        running_totals.delivery_quality,
        running_totals.WINDOW_KEY,
        resolve_output_folder(spark, output_dir) / "delivery_quality",
    )


def _keep_current(
    source: ParquetTable,
    aggregate: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    folder: Folder,
) -> DataFrame:
    """Upsert a streaming aggregation of ``source`` into a keyed table and return its contents."""
    target = KeyedTable(folder / "table", dict(aggregate(source.read()).dtypes), key)
    replay_table(
        source,
        lambda df: [
            running_totals.upsert_into(aggregate(df), target, folder / "checkpoint")
        ],
        folder / "replay",
    )
    return target.read()

"""Update the silver and gold tables incrementally as listing records arrive.

The tract lookup is a stateless stream-static join. Pass the result of ``Geography.indexed()`` to
avoid parsing the geometries again in every micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lodgelens.plans.facts import FACT_INPUT_COLUMNS
from lodgelens.plans.listings import clean_listings
from lodgelens.plans.silver import Geography, enrich_listings
from lodgelens.schemas import SILVER_SCHEMA
from lodgelens.storage.folder import Folder
from lodgelens.storage.keyed_table import KeyedTable
from lodgelens.storage.parquet import ParquetTable
from lodgelens.streaming import running_totals
from lodgelens.streaming.inbox import Inbox


def append_to_silver(
    raw_df: DataFrame, geography: Geography, table: ParquetTable, checkpoint: Folder
) -> DataStreamWriter:
    """Build a writer that appends each valid record to a silver table exactly once.

    Spark's file sink logs the files of each committed batch, and readers see only those files, so
    the table must have no other writer.
    """
    return _build_append_writer(
        enrich_listings(clean_listings(raw_df), geography), table, checkpoint
    )


def maintain_neighborhood_month(
    raw_df: DataFrame, geography: Geography, fact_table: KeyedTable, work_dir: Folder
) -> list[DataStreamWriter]:
    """Build two writers: one enriches the records, the other aggregates them into the fact table.

    The queries are separate because Spark splits skewed join keys only in stateless streams.
    """
    schema = {
        name: SILVER_SCHEMA[name]
        for name in FACT_INPUT_COLUMNS["fact_neighborhood_month"]
    }
    enriched_table = ParquetTable(work_dir / "enriched", schema)
    enriched_table.folder.create()
    silver_df = enrich_listings(clean_listings(raw_df), geography).select(*schema)
    totals_df = running_totals.aggregate_neighborhood_month(
        Inbox(enriched_table.folder, schema).read_stream()
    )
    return [
        _build_append_writer(silver_df, enriched_table, work_dir / "enrich_checkpoint"),
        running_totals.upsert_into(
            totals_df, fact_table, work_dir / "totals_checkpoint"
        ),
    ]


def _build_append_writer(
    df: DataFrame, table: ParquetTable, checkpoint: Folder
) -> DataStreamWriter:
    table.folder.create()
    writer = (
        table.arranged(df)
        .writeStream.format("parquet")
        .partitionBy(*table.partition_by)
    )
    return writer.options(path=table.folder.path, checkpointLocation=checkpoint.path)

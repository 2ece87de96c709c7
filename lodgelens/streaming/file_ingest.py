"""Ingest listing CSV files into the bronze table as they arrive and log each load in a ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lodgelens.schemas import EXTRA_COLUMNS_SCHEMA, SNAPSHOT_SCHEMA, SNAPSHOT_KEY
from lodgelens.sources.landing import land_listing_files
from lodgelens.sources.listing_csv import BRONZE_SCHEMA, read_listing_files
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import ParquetTable

_FILE_SCHEMA = {"file_id": "bigint", **SNAPSHOT_SCHEMA}
_BATCH_SCHEMA = {"batch_id": "bigint"}


@dataclass(frozen=True)
class FileIngest:
    """A streaming file ingestion job that stores its output and checkpoint under ``folder``.

    ``landing`` holds the raw files. Files whose snapshot is not in the manifest are quarantined in
    ``set_aside`` and can be loaded later with ``read_listing_files``. Each batch writes its own
    ``batch_id`` partitions and overwrites them if it is replayed after a restart, so every file is
    loaded exactly once.
    """

    folder: Folder
    manifest: DataFrame

    @property
    def bronze(self) -> ParquetTable:
        """The table of ingested records, with CSV fields stored as strings."""
        schema = BRONZE_SCHEMA | EXTRA_COLUMNS_SCHEMA | _BATCH_SCHEMA
        return ParquetTable(
            self.folder / "bronze", schema, [*SNAPSHOT_KEY, *_BATCH_SCHEMA]
        )

    @property
    def ledger(self) -> ParquetTable:
        """The audit table with each file's status (loaded, empty or unlisted) and counts."""
        schema = {
            **_FILE_SCHEMA,
            "status": "string",
            "records": "bigint",
            "listing_ids": "bigint",
        }
        return ParquetTable(
            self.folder / "ledger", schema | _BATCH_SCHEMA, list(_BATCH_SCHEMA)
        )

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of files.

        ``files_df`` must have ``file_id``, ``city``, ``snapshot_date`` and ``csv_text`` columns.
        """
        self.bronze.folder.create()
        self.ledger.folder.create()
        checkpoint = self.folder / "checkpoint"
        return files_df.writeStream.foreachBatch(self.load).options(
            checkpointLocation=checkpoint.path
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load one batch of files. The ledger is written last, with counts from the stored rows."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        manifest_df = self.manifest.select(*SNAPSHOT_KEY, F.lit(True).alias("listed"))
        files_df = batch_df.join(manifest_df, list(SNAPSHOT_KEY), "left")
        landing = f"landing/batch_{batch_id}"
        land_listing_files(
            files_df, self.folder, subfolder=f"if(listed, '{landing}', 'set_aside')"
        )
        records_df = read_listing_files(self.folder / landing)
        self.bronze.replace_partitions(records_df.withColumn("batch_id", batch_id_col))

        partitions = [
            f"{city}/{snapshot}/batch_id={batch_id}"
            for city in (self.folder / landing).names()
            for snapshot in (self.folder / landing / city).names()
        ]
        counts_df = (
            self.bronze.read_partitions(partitions)
            .groupBy("file_id")
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("id").alias("listing_ids"),
            )
        )
        status = F.expr("if(listed, if(records > 0, 'loaded', 'empty'), 'unlisted')")
        ledger_df = (
            files_df.join(counts_df, "file_id", "left")
            .fillna(0, ["records", "listing_ids"])
            .withColumns({"status": status, "batch_id": batch_id_col})
        )
        self.ledger.replace_partitions(ledger_df.select(*self.ledger.schema))

"""Readers for listing CSV files under ``city=<city>/snapshot_date=<date>/``."""

from pyspark.sql import DataFrame

from lodgelens.operators.sizing import filter_by_keys, is_small_input
from lodgelens.schemas import LISTING_FILE_COLUMNS, SNAPSHOT_SCHEMA
from lodgelens.sources.csv_files import find_csv_files, read_csv_files
from lodgelens.storage.folder import Folder
from lodgelens.storage.scratch import materialize_to_parquet

BRONZE_SCHEMA = {
    "file_id": "bigint",
    **SNAPSHOT_SCHEMA,
    **dict.fromkeys(LISTING_FILE_COLUMNS, "string"),
}


def read_listing_files(
    folder: Folder, manifest_df: DataFrame | None = None
) -> DataFrame:
    """Read CSV values as strings into ``BRONZE_SCHEMA``, with unknown columns in ``extra_columns``.

    If ``manifest_df`` is given, only the files of its snapshots are opened. ``file_id`` is the
    number in a file name like ``listings_42.csv.gz``, or null if there is none.
    """
    files_df = find_csv_files(folder, SNAPSHOT_SCHEMA)
    if manifest_df is not None:
        files_df = filter_by_keys(files_df, manifest_df.select(*SNAPSHOT_SCHEMA))
    file_id_expr = r"regexp_extract(path, r'_(-?[0-9]+)\.csv(?:\.gz)?$', 1)"
    files_df = files_df.selectExpr(
        "path", f"try_cast({file_id_expr} AS bigint) AS file_id", *SNAPSHOT_SCHEMA
    )
    return read_csv_files(files_df, folder, LISTING_FILE_COLUMNS)


def load_manifest_records(folder: Folder, manifest_df: DataFrame) -> DataFrame:
    """Load the raw records of the snapshots in the manifest for the silver job.

    That job scans large inputs twice, so they are parsed once and materialised as Parquet, which is
    also splittable.
    """
    raw_df = read_listing_files(folder, manifest_df).drop("file_id")
    return raw_df if is_small_input(raw_df) else materialize_to_parquet(raw_df)

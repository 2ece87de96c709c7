"""Readers for census median household income CSV files (table B19013)."""

from pyspark.sql import DataFrame

from lodgelens.schemas import create_small_df
from lodgelens.sources.csv_files import find_csv_files, read_csv_files
from lodgelens.storage.folder import Folder

# Maps CSV header names to ``tract_income_raw`` column names.
INCOME_COLUMNS = {
    "GEO_ID": "geo_id",
    "NAME": "geo_name",
    "B19013_001E": "b19013_001e",
    "B19013_001M": "b19013_001m",
}


def read_income_files(folder: Folder) -> DataFrame:
    """The lines of all files under ``income_file=<name>/``, ready for ``clean_income``."""
    # Spark writes empty strings to the null partition. Names are never null, so restore them to "".
    return _read_income_lines(
        find_csv_files(folder, {"income_file": "string"}).fillna(""), folder
    )


def read_named_income_files(folder: Folder, relative_paths: list[str]) -> DataFrame:
    """Read the income files at the given paths within ``folder`` as input for ``clean_income``."""
    rows = [((folder / path).uri(), path) for path in relative_paths]
    files_df = create_small_df(
        folder.spark, rows, {"path": "string", "income_file": "string"}
    )
    return _read_income_lines(files_df, folder)


def _read_income_lines(files_df: DataFrame, folder: Folder) -> DataFrame:
    income_df = read_csv_files(files_df, folder, list(INCOME_COLUMNS))
    return income_df.withColumnsRenamed(INCOME_COLUMNS).drop("extra_columns")

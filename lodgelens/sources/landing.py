"""Write files delivered as table rows to a landing folder for the standard file readers."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.sizing import repartition_to_cores
from lodgelens.sources import task_files
from lodgelens.sources.income_csv import INCOME_COLUMNS
from lodgelens.storage.folder import Folder


def create_landing_folder(output_folder: Folder) -> Folder:
    """Return a unique landing folder to isolate this run's files from those of earlier runs."""
    return output_folder / "landing" / uuid.uuid4().hex


def land_listing_files(
    files_df: DataFrame, folder: Folder, subfolder: str = "NULL"
) -> int:
    """Write each ``csv_text`` to ``city=<city>/snapshot_date=<date>/listings_<file_id>.csv.gz``.

    ``subfolder`` is a SQL expression for an optional directory above the city partitions. Returns
    the number of files written.
    """
    folder.create()
    landing_df = files_df.selectExpr(
        "file_id",
        "city",
        "snapshot_date",
        "csv_text",
        f"string({subfolder}) AS subfolder",
    )
    write_partition = partial(task_files.write_files, folder_uri=folder.uri())
    return (
        repartition_to_cores(landing_df)
        .mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def land_income_files(income_df: DataFrame, folder: Folder) -> None:
    """Write the lines of each ``income_file`` as one CSV file in ``income_file=<name>/``."""
    columns = (
        F.col(column).alias(header_name)
        for header_name, column in INCOME_COLUMNS.items()
    )
    writer = income_df.select("income_file", *columns).repartition("income_file").write
    writer.partitionBy("income_file").csv(
        folder.path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

"""Reader for CSV files whose headers may differ.

Spark's CSV source applies one header to all files in a scan, which silently misaligns columns when
headers differ. It also rewrites line endings inside quotes and fails on records with too many
fields. This module therefore uses Spark to list, prune and distribute the files, and each task
streams its files through a single parser for both headers and records. Neither the query plan nor
the schema depends on the headers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lodgelens.schemas import EXTRA_COLUMNS_SCHEMA, Schema, to_ddl, create_empty_df
from lodgelens.sources import task_files
from lodgelens.storage.folder import Folder

FILE_PATTERN = "*.{csv,csv.gz}"

# Schema of Spark's binaryFile source, which opens a file only if the content column is selected.
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def find_csv_files(folder: Folder, partition_schema: Schema) -> DataFrame:
    """List the ``path`` and partition values of each CSV file in ``<column>=<value>`` folders."""
    partition_glob = "/".join(f"{name}=*" for name in partition_schema)
    if not folder.has_match(partition_glob):
        return create_empty_df(folder.spark, {"path": "string", **partition_schema})
    reader = folder.spark.read.format("binaryFile").schema(
        to_ddl({**_BINARY_FILE_SCHEMA, **partition_schema})
    )
    files_df = reader.load(
        (folder / partition_glob).path,
        basePath=folder.path,
        pathGlobFilter=FILE_PATTERN,
    )
    return files_df.select("path", *partition_schema)


def read_csv_files(
    files_df: DataFrame, folder: Folder, columns: Sequence[str]
) -> DataFrame:
    """Expand each ``path``, which must be under ``folder``, into that file's data records.

    Values map to ``columns`` by exact header name, and unrecognised columns go to the
    ``extra_columns`` map. Missing and empty fields are null, fields beyond the header are dropped,
    and all other text is unchanged. Records end in LF or CRLF, and blank lines are skipped.
    Malformed content never fails the read, and files are never fully loaded into memory.
    """
    schema = (
        dict(files_df.drop("path").dtypes)
        | dict.fromkeys(columns, "string")
        | EXTRA_COLUMNS_SCHEMA
    )
    read_partition = partial(
        task_files.read_records, folder_uri=folder.uri(), columns=columns
    )
    return files_df.mapInArrow(read_partition, to_ddl(schema))

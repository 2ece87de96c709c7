"""Streaming file sources for folders of incoming files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lodgelens.schemas import Schema, to_ddl
from lodgelens.storage.folder import Folder


@dataclass(frozen=True)
class Inbox:
    """A folder of incoming Parquet files. ``files_per_batch`` limits the micro-batch size."""

    folder: Folder
    schema: Schema
    files_per_batch: int = 10_000

    def read_stream(self, file_glob: str = "*") -> DataFrame:
        """Return a streaming DataFrame over the files whose names match ``file_glob``."""
        reader = self.folder.spark.readStream.schema(to_ddl(self.schema))
        # By default, Spark ignores files more than a week older than the latest file.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        path = self.folder.path
        if self.folder.is_file():
            # Spark can stream a single file only if its path is a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path, pathGlobFilter=file_glob)

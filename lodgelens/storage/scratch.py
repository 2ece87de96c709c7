"""Intermediate results, kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lodgelens.session import is_local
from lodgelens.storage.folder import Folder

log = logging.getLogger(__name__)

OUTPUT_DIR_SETTING = "spark.lodgelens.outputDir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not is_local(context.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="lodgelens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, defaulting to a new one under ``spark.lodgelens.outputDir``.

    If neither is set, the output is treated as temporary and goes to scratch space.
    """
    if path:
        return Folder(spark, path)
    parent = spark.conf.get(OUTPUT_DIR_SETTING, None)
    folder = (
        Folder(spark, parent) / uuid.uuid4().hex
        if parent
        else ScratchSpace(spark).folder
    )
    log.info("writing to %s", folder.path)
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to avoid recomputing it in a plan that reads it several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but backed by Parquet files that are deleted on application exit."""
    return ScratchSpace(rows.sparkSession).write(rows)


class ScratchSpace:
    """A temporary folder on shared storage for intermediate tables.

    Iterative algorithms need tables: a checkpoint inherits its plan's size estimate, and estimates
    multiply across repeated joins until planning stalls. The folder is deleted at the end of a
    ``with`` block, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        self.folder = get_shared_folder(spark) / f"lodgelens-scratch-{uuid.uuid4().hex}"
        self.folder.create()
        file_system, path = self.folder.resolve()
        file_system.deleteOnExit(path)

    def write(self, rows: DataFrame, **options) -> DataFrame:
        """Write the DataFrame to Parquet with any extra writer options and read it back."""
        path = (self.folder / uuid.uuid4().hex).path
        rows.write.options(compression="zstd", **options).parquet(path)
        return self.folder.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = self.folder.resolve()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)

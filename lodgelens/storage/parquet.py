"""Plain Parquet tables with a declared schema and explicit overwrite modes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.schemas import Schema, to_ddl, create_empty_df
from lodgelens.storage.folder import Folder

LOOKUP_BYTES = 2**20


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files. Written rows may have more columns than ``schema`` declares.

    Pass ``grouped=True`` to skip the shuffle when the data is already clustered by partition.
    """

    folder: Folder
    schema: Schema
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table with the declared columns, order and types, even if it has no files."""
        reader = self.folder.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(self.folder.path).selectExpr(*self.schema)

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions, skipping missing ones, without listing any other folder."""
        paths = [
            (self.folder / name).path
            for name in partitions
            if (self.folder / name).exists()
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(to_ddl(self.schema))
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .selectExpr(*self.schema)
        )

    def read_lookup(self) -> DataFrame:
        """Read the table, adding a broadcast hint if its files total at most ``LOOKUP_BYTES``.

        Joins on a low-cardinality key such as city must not shuffle, even with auto-broadcast off.
        """
        return (
            F.broadcast(self.read())
            if self.folder.size() <= LOOKUP_BYTES
            else self.read()
        )

    def replace(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the whole table, including partitions that are absent from ``df``."""
        self._write(df, "static", grouped)

    def replace_partitions(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite or add the partitions present in ``df``, leaving the others unchanged."""
        self._write(df, "dynamic", grouped)

    def arranged(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Rebalance ``df`` so small partitions produce few files and large ones use many tasks."""
        if grouped or not self.partition_by:
            return df
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, overwrite_mode: str, grouped: bool) -> None:
        self.folder.create()
        writer = self.arranged(df, grouped).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(
            self.folder.path, mode="overwrite"
        )


class VersionedTable(ParquetTable):
    """A small table that remains readable while a merge writes a new revision.

    Previous revisions are kept in the sibling folder ``<folder>_revisions``.
    """

    @property
    def _revisions(self) -> Folder:
        return Folder(self.folder.spark, f"{self.folder.path}_revisions")

    def read(self) -> DataFrame:
        """Read the current revision, or the previous one if ``revise`` failed between renames."""
        if not self.folder.exists() and (self._revisions / "retired").names():
            return self.read_previous()
        return super().read()

    def read_previous(self) -> DataFrame:
        """Read the revision replaced by the last ``revise`` call."""
        archive_dir = self._revisions / "retired"
        return ParquetTable(archive_dir / archive_dir.names()[-1], self.schema).read()

    def revise(self, df: DataFrame) -> None:
        """Stage ``df``, which may be derived from this table, then swap it in."""
        staging_dir = self._revisions / "staged"
        archive_dir = self._revisions / "retired"
        ParquetTable(staging_dir, self.schema, self.partition_by).replace(df)
        archive_dir.create()
        if self.folder.exists():
            self.folder.move_to(archive_dir / f"{len(archive_dir.names()):08}")
        staging_dir.move_to(self.folder)


def overwrite_and_read(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the folder with ``df`` and read the result back."""
    table = ParquetTable(folder, dict(df.dtypes), partition_by)
    table.replace(df)
    return table.read()

"""Crash-safe upserts and deletes on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_null_safe
from lodgelens.schemas import Schema, to_ddl, create_empty_df
from lodgelens.storage.folder import Folder


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``old_row`` and ``new_row`` for each changed key, with null for a missing side."""
    row_struct = f"struct({', '.join(old_df.columns)})"
    joined_df = join_null_safe(
        old_df.selectExpr(*key, f"{row_struct} AS old_row"),
        new_df.selectExpr(*key, f"{row_struct} AS new_row"),
        key,
        "full",
    )
    return joined_df.filter("NOT old_row <=> new_row").select("old_row", "new_row")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus deltas.

    A merge writes only its changed rows, to a new folder ``changes/commit=N``. Every
    ``compact_after`` merges, the deltas are compacted into a new base, ``full/commit=N``. A folder
    is committed once its marker is in ``_commits`` and is immutable afterwards, so merges are
    atomic for readers. Concurrent writers are not supported. Key comparisons are null-safe.
    """

    folder: Folder
    schema: Schema
    key: Sequence[str]
    compact_after: int = 16

    def exists(self) -> bool:
        return self._versions()[0] is not None

    def read(self) -> DataFrame:
        """Return the current rows. Later merges do not affect the returned DataFrame."""
        base_version, delta_versions = self._versions()
        spark = self.folder.spark
        if base_version is None:
            return create_empty_df(spark, self.schema)
        base_df = spark.read.schema(to_ddl(self.schema)).parquet(
            self._path("full", base_version)
        )
        if not delta_versions:
            return base_df
        changes_df = (
            spark.read.schema(
                to_ddl({**self.schema, "deleted": "boolean", "commit": "bigint"})
            )
            .option("basePath", (self.folder / "changes").path)
            .parquet(*(self._path("changes", version) for version in delta_versions))
        )
        if len(delta_versions) > 1:
            latest_change = F.max_by(F.struct(*self.schema, "deleted"), "commit").alias(
                "newest"
            )
            changes_df = (
                changes_df.groupBy(*self.key).agg(latest_change).select("newest.*")
            )
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT deleted").selectExpr(*self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        base_version, delta_versions = self._versions()
        version = (
            0 if base_version is None else max([base_version, *delta_versions]) + 1
        )
        self._write(df.selectExpr(*self.schema), "full", version)

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.replace(create_empty_df(self.folder.spark, self.schema))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update the rows of ``df``, which must have unique keys.

        Streaming queries pass the batch ID as ``version`` so that replayed batches are ignored.
        """
        self._commit(df.selectExpr(*self.schema, "false AS deleted"), version)

    def merge(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Apply the inserts, updates and deletes that turn stored ``old_df`` into ``new_df``."""
        changes_df = diff_by_key(old_df, new_df, self.key).selectExpr(
            "coalesce(new_row, old_row) AS changed", "new_row IS NULL AS deleted"
        )
        self._commit(changes_df.select("changed.*", "deleted"))

    def compact(self) -> None:
        """Compact pending deltas into a new base snapshot that any Parquet reader can use."""
        _, delta_versions = self._versions()
        if delta_versions:
            self._write(self.read(), "full", delta_versions[-1])

    def _commit(self, changes_df: DataFrame, version: int | None = None) -> None:
        base_version, delta_versions = self._versions()
        if base_version is None:
            self._write(
                changes_df.filter("NOT deleted").drop("deleted"), "full", version or 0
            )
            return
        latest_version = max([base_version, *delta_versions])
        if version is not None and version <= latest_version:
            # A stateful query commits its state only when the batch is consumed.
            changes_df.write.format("noop").mode("overwrite").save()
            return
        self._write(
            changes_df, "changes", latest_version + 1 if version is None else version
        )
        if len(delta_versions) + 1 >= self.compact_after:
            self.compact()

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        df.write.mode("overwrite").parquet(self._path(kind, version))
        (self.folder / "_commits").mark(f"{kind}-{version}")

    def _path(self, kind: str, version: int) -> str:
        return (self.folder / kind / f"commit={version}").path

    def _versions(self) -> tuple[int | None, list[int]]:
        """Return the latest base snapshot version and the delta versions committed after it."""
        committed = {"full": [], "changes": []}
        for marker in (self.folder / "_commits").names():
            kind, _, version = marker.partition("-")
            if kind in committed:
                committed[kind].append(int(version))
        if not committed["full"]:
            return None, []
        base_version = max(committed["full"])
        return base_version, sorted(v for v in committed["changes"] if v > base_version)

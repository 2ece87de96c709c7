"""Manage tables and views in a session catalog database."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lodgelens.functions.sql import identifier, literal, short_digest
from lodgelens.schemas import Schema, to_ddl
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import ParquetTable

DATABASE_SETTING = "spark.lodgelens.database"

_STAGING_SUFFIX = "__staged"


@dataclass(frozen=True)
class Warehouse:
    """A database whose table files are stored under ``folder``."""

    folder: Folder
    database: str

    @classmethod
    def open(cls, folder: Folder, database: str | None = None) -> Warehouse:
        """Open the warehouse, creating its database if it does not exist.

        ``database`` defaults to the ``spark.lodgelens.database`` setting, then to a name derived
        from the folder, so that runs with different outputs never overwrite each other's tables.
        """
        spark, location = folder.spark, folder.uri()
        database = (
            database
            or spark.conf.get(DATABASE_SETTING, None)
            or f"lodgelens_{short_digest(location)}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {literal(location)}"
        )
        return cls(Folder(spark, location), database)

    def qualified(self, name: str) -> str:
        return f"{identifier(self.database)}.{identifier(name)}"

    def has(self, name: str) -> bool:
        return self.folder.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.folder.spark.table(self.qualified(name))

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table or replace its schema and data. A failed write leaves it unchanged."""
        self.stage_table(name, df, partition_by)
        self.promote(name)

    def stage_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Write ``df`` to a staging table and read it back, without publishing it.

        Each table alternates between two folders, so the active one is never written to.
        """
        dir_a, dir_b = (self.folder / name.lower() / slot for slot in "ab")
        staging_dir = (
            dir_b if self.has(name) and self._location(name).endswith("/a") else dir_a
        )
        writer = (
            ParquetTable(staging_dir, dict(df.dtypes), partition_by).arranged(df).write
        )
        writer = writer.options(path=staging_dir.path, partitionOverwriteMode="static")
        writer.saveAsTable(
            self.qualified(name + _STAGING_SUFFIX),
            "parquet",
            "overwrite",
            [*partition_by],
        )
        return self.read(name + _STAGING_SUFFIX)

    def promote(self, name: str) -> None:
        """Replace the table with its staging table. This is a metadata-only operation."""
        spark = self.folder.spark
        table = self.qualified(name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"ALTER TABLE {self.qualified(name + _STAGING_SUFFIX)} RENAME TO {table}"
        )

    def register_table(self, name: str, schema: Schema, data_dir: Folder) -> None:
        """Register an external table over the Parquet files in ``data_dir``, which may be empty."""
        data_dir.create()
        spark = self.folder.spark
        table = self.qualified(name)
        location = literal(data_dir.uri())
        if self.has(name):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(
                f"CREATE TABLE {table} ({to_ddl(schema)}) USING parquet LOCATION {location}"
            )

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace the view, plus a temp view that exposes it by its unqualified name."""
        spark = self.folder.spark
        spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {identifier(name)} AS TABLE {self.qualified(name)}"
        )

    def _location(self, name: str) -> str:
        metadata_df = self.folder.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        return json.loads(metadata_df.first()[0])["location"].rstrip("/")

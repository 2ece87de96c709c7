"""Bronze folder of raw downloads: listing CSV files, census shapefiles and census income files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators.joins import union_by_name
from lodgelens.schemas import SNAPSHOT_SCHEMA, create_small_df
from lodgelens.sources.income_csv import read_named_income_files
from lodgelens.sources.listing_csv import load_manifest_records
from lodgelens.sources.shapefile import read_shapefile_pairs
from lodgelens.storage.folder import Folder


@dataclass(frozen=True)
class CityConfig:
    """Source configuration for one city. Cities may share a shape set and an income file.

    ``shape_set`` is a folder of ``.shp`` and ``.dbf`` files and ``income_file`` is a CSV file, both
    relative to the bronze folder.
    """

    city: str
    city_code: str
    shape_set: str
    income_file: str
    snapshots: Sequence[date]


def parse_cities(json_text: str) -> list[CityConfig]:
    """Parse a JSON array of objects with the ``CityConfig`` fields. Dates are yyyy-mm-dd."""
    cities = [
        CityConfig(
            **{
                **entry,
                "snapshots": sorted(set(map(date.fromisoformat, entry["snapshots"]))),
            }
        )
        for entry in json.loads(json_text)
    ]
    if not cities:
        raise ValueError("no city is listed")
    for field in ("city", "city_code"):
        if len({getattr(city, field) for city in cities}) < len(cities):
            raise ValueError(f"a {field} is listed twice")
    return cities


def city_sources(spark: SparkSession, cities: Sequence[CityConfig]) -> DataFrame:
    """Build the lookup table that maps each city to its code, shape set and income file."""
    schema = dict.fromkeys(("city", "city_code", "shape_set", "income_file"), "string")
    return create_small_df(
        spark, [[getattr(city, name) for name in schema] for city in cities], schema
    )


@dataclass(frozen=True)
class BronzeFolder:
    """Read-only access to the configured cities' raw downloads as DataFrames."""

    folder: Folder
    cities: Sequence[CityConfig]

    def manifest(self) -> DataFrame:
        """Return the snapshots to load."""
        rows = [
            (city.city, snapshot_date)
            for city in self.cities
            for snapshot_date in city.snapshots
        ]
        return create_small_df(self.folder.spark, rows, SNAPSHOT_SCHEMA)

    def listing_records(self) -> DataFrame:
        """Read the listing records of the snapshots in the manifest, with CSV values as strings."""
        return load_manifest_records(self.folder, self.manifest())

    def shapefile_pairs(self) -> DataFrame:
        """Read the binary shapefile pairs of each distinct shape set."""
        return union_by_name(
            read_shapefile_pairs(
                self.folder.spark, (self.folder / shape_set).path, shape_set
            )
            for shape_set in sorted({city.shape_set for city in self.cities})
        )

    def income_lines(self) -> DataFrame:
        """Read the rows of each distinct income file."""
        income_files = sorted({city.income_file for city in self.cities})
        return read_named_income_files(self.folder, income_files)

"""Enrich listings with their census tract and its median income."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lodgelens.functions.sql import identifier
from lodgelens.operators.polygon_join import PolygonIndex, build_grid, parse_shapes
from lodgelens.plans.income import clean_income


@dataclass(frozen=True)
class Geography:
    """The reference tables ``tract_shapes``, ``tract_income_raw`` and ``city_sources``."""

    shapes: DataFrame
    income_lines: DataFrame
    cities: DataFrame
    stored_index: PolygonIndex | None = None

    def indexed(self) -> Geography:
        """Return a copy with ``income_index`` checkpointed, for jobs that enrich several times."""
        return replace(self, stored_index=self.income_index().checkpointed())

    def covered(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the cities listed in ``city_sources``."""
        return df.join(self.cities, "city", "left_semi")

    def city_tracts(self) -> DataFrame:
        """Join each city's sources to every shape in its current shape set."""
        return self.shapes.withColumnRenamed("geoid", "tract_geoid").join(
            self.cities, "shape_set"
        )

    def parsed_tracts(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the parsed tracts on ``shape_set``, adding ``tract_geoid`` and ``pieces``.

        Each shape is parsed once, even if several cities share it. Unused shapes are not parsed.
        """
        shapes = self.shapes.selectExpr(
            "shape_set", "geoid AS tract_geoid", "geometry_wkt"
        )
        return parse_shapes(shapes.join(df, "shape_set", "left_semi")).join(
            df, "shape_set"
        )

    def index(self, parsed_tracts: DataFrame, *columns: str) -> PolygonIndex:
        """Build a spatial index for joins by ``city`` that add ``columns`` to each point."""
        return PolygonIndex.build(
            parsed_tracts.select("city", *columns, "pieces"), build_grid(self.shapes)
        )

    def income_index(self) -> PolygonIndex:
        """Return a spatial index of each city's tracts with ``tract_geoid`` and ``median_income``.

        Income is joined to the tracts rather than to the listings. The much larger and wider
        listings table then needs one join instead of two, and listings outside every tract do not
        cause skew on a null join key.
        """
        if self.stored_index:
            return self.stored_index
        income = clean_income(self.income_lines)
        tracts = self.parsed_tracts(self.cities)
        tracts_with_income = tracts.join(income, ["income_file", "tract_geoid"], "left")
        return self.index(tracts_with_income, "tract_geoid", "median_income")


def enrich_listings(
    clean_listings: DataFrame, geography: Geography, by_city: bool = False
) -> DataFrame:
    """Add ``tract_geoid`` and ``median_income`` to a batch or stream of clean listings.

    Listings on a border or outside every tract are kept, with nulls. Overlapping shapes and
    duplicate income rows produce one row per match. With ``by_city``, batch output is distributed
    for a table partitioned by city first, so the text columns are shuffled only once for both the
    join and the write.
    """
    enriched = geography.income_index().containing(
        geography.covered(clean_listings), ["city"], by_city
    )
    return enriched.selectExpr(
        *map(identifier, clean_listings.columns), "tract_geoid", "median_income"
    )

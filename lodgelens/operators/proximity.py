"""Exact radius and nearest-neighbour searches that scale to dense clusters of points.

Points have a ``latitude``, a ``longitude`` and a ``scope`` of any type. They only match points
with the same scope, such as the same city and room type.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import sphere
from lodgelens.functions.sql import literal
from lodgelens.operators.joins import union_by_name
from lodgelens.operators.sizing import broadcast_if_small, task_count
from lodgelens.storage.scratch import checkpointed

LOCATION_KEY = ("latitude", "longitude", "scope")

# A cell with more locations than this is split into cubes, SPLITS per axis, down to a millimetre.
MAX_LEAF_LOCATIONS = 512
SPLITS = 4
MIN_CUBE_SIDE = 0.001

# Padding added to bounds, in metres, to absorb floating-point error in Earth-scale coordinates.
_TOLERANCE = literal(1e-6)
_AXES = ("x", "y", "z")
_DISTANCE = "sqrt((x - _x) * (x - _x) + (y - _y) * (y - _y) + (z - _z) * (z - _z))"


def aggregate_by_location(points: DataFrame, *measures: Column) -> DataFrame:
    """Group points by ``LOCATION_KEY`` into one row per *location*, with the given aggregates.

    For example, all the flats in a building collapse into a single row.
    """
    return checkpointed(points.groupBy(*LOCATION_KEY).agg(*measures))


def cube_key(side_length: float) -> str:
    """Return SQL for the key of the cube that contains a point. ``side_length`` is in metres."""
    position = sphere.to_cartesian("latitude", "longitude")
    indices = (
        f"floor({value} / {literal(side_length)}) AS {axis}"
        for axis, value in position.items()
    )
    return f"struct({', '.join(indices)})"


@dataclass(frozen=True)
class LocationTree:
    """A spatial index that assigns locations to cells and recursively subdivides dense cells.

    ``levels[n]`` holds the nodes at depth ``n``: individual locations for sparse cells, and
    per-cube aggregates for dense ones. A search runs one equi-join per level. No join key has more
    than ``leaf_spots`` rows, and a cube entirely within the search radius is returned as one
    aggregate instead of as individual locations.

    Each node is a bounding sphere with centre ``x``, ``y``, ``z`` and radius ``_extent``, which is
    0 for a location. It belongs to ``_cell``, and a cube's children are keyed by its ``_inner`` in
    the next level. Distances are chord lengths, which sort the same as great-circle distances.
    """

    levels: Sequence[DataFrame]
    radius: float
    measures: Sequence[str]

    @classmethod
    def build(
        cls,
        locations: DataFrame,
        radius: float,
        leaf_spots: int = MAX_LEAF_LOCATIONS,
        **aggregates: Column,
    ) -> LocationTree:
        """Index the output of ``aggregate_by_location`` for searches of up to ``radius`` metres.

        ``aggregates`` maps each column that a search returns to the expression that aggregates it
        over a cube, such as ``listings=F.sum("listings")``.
        """
        location_cells = locations.selectExpr(
            *LOCATION_KEY,
            *aggregates,
            *_cartesian_columns(),
            f"{_root_cell(radius)} AS _cell",
        )
        side_length, levels = 2.0 * radius, []
        while True:
            leaves = location_cells.selectExpr(
                "*", "0D AS _extent", "bigint(NULL) AS _inner"
            )
            cell_counts = location_cells.groupBy("_cell").count()
            dense_cells = broadcast_if_small(
                cell_counts.filter(f"count > {leaf_spots}")
            )
            if side_length < MIN_CUBE_SIDE or dense_cells.isEmpty():
                return cls([*levels, leaves], radius, tuple(aggregates))
            side_length /= SPLITS
            dense_locations = location_cells.join(dense_cells, "_cell", "left_semi")
            dense_locations = checkpointed(
                dense_locations.selectExpr(
                    "*", f"xxhash64(_cell, {cube_key(side_length)}) AS _inner"
                )
            )
            leaves = leaves.join(dense_cells, "_cell", "left_anti")
            levels.append(
                union_by_name([leaves, _summarise_cubes(dense_locations, aggregates)])
            )
            location_cells = dense_locations.selectExpr(
                "* EXCEPT (_cell, _inner)", "_inner AS _cell"
            )

    @property
    def is_crowded(self) -> bool:
        """Whether any cell had to be split."""
        return len(self.levels) > 1

    def within(
        self,
        origins: DataFrame,
        keep: Sequence[str],
        summary_width: float | None = None,
        only_if: str = "true",
    ) -> DataFrame:
        """Run a radius search from each origin, returning its ``keep`` columns and ``found``.

        The ``found`` struct holds the measures of one location or a whole cube. Together, an
        origin's rows cover every location in range exactly once, including its own. Cubes wider
        than ``summary_width`` metres are always expanded. A location or cube is pruned unless it
        satisfies ``only_if``, a SQL predicate on ``keep`` and ``found``.
        """
        emit_condition = f"{_DISTANCE} + _extent <= _reach"
        if summary_width is not None:
            emit_condition += (
                f" AND 2 * _extent <= {literal(sphere.chord_length(summary_width))}"
            )
        frontier = self._set_out(origins, keep)
        results = []
        for level in self.levels:
            candidates = self._meet(frontier, level).filter(only_if)
            results.append(candidates.filter(emit_condition).select(*keep, "found"))
            frontier = _descend(candidates.filter(f"NOT ({emit_condition})"), keep)
        return union_by_name(results)

    def nearest(self, k: int, eligible: str, tolerance: float = 0.0) -> DataFrame:
        """Return candidates (``found``) covering each location's ``k`` nearest eligible neighbours.

        ``eligible`` names a summed measure that is 1 for an eligible location and 0 otherwise. The
        location itself and any up to ``tolerance`` metres beyond the k-th neighbour are returned in
        addition to those ``k``.
        """
        origins = self._with_first_guess(k, eligible)
        frontier = self._set_out(
            origins, LOCATION_KEY, reach=f"_guess + {literal(tolerance)}"
        )
        # The far side of a cube with enough eligible locations bounds the search radius.
        max_distance = f"if(found.{eligible} > {k}, {_DISTANCE} + _extent, NULL)"
        upper_bound = f"min({max_distance}) OVER (PARTITION BY {', '.join(LOCATION_KEY)}) + {literal(tolerance)}"
        results = []
        for level in self.levels:
            candidates = self._meet(frontier, level.filter(f"{eligible} > 0"))
            results.append(
                candidates.filter("_inner IS NULL").select(*LOCATION_KEY, "found")
            )
            cubes = candidates.filter("_inner IS NOT NULL").selectExpr(
                "* EXCEPT (_reach)", f"least(_reach, {upper_bound}) AS _reach"
            )
            frontier = _descend(
                cubes.filter(f"{_DISTANCE} - _extent <= _reach"), LOCATION_KEY
            )
        return union_by_name(results)

    def _set_out(
        self, origins: DataFrame, keep: Sequence[str], reach: str = "NULL"
    ) -> DataFrame:
        """Explode each origin into the root cells that its chord radius ``_reach`` can overlap."""
        max_chord = literal(sphere.chord_length(self.radius))
        offsets = [f"{sign}_reach / {max_chord} / 2" for sign in "-+"]
        corner_cells = ", ".join(
            _root_cell(self.radius, lat_offset, lon_offset)
            for lat_offset in offsets
            for lon_offset in offsets
        )
        # Origins are small but compute-heavy, so Spark would give the search too few partitions.
        return (
            origins.repartition(task_count(origins.sparkSession))
            .selectExpr(
                "*", *_cartesian_columns(), f"least({reach}, {max_chord}) AS _reach"
            )
            .selectExpr("*", f"explode(array_distinct(array({corner_cells}))) AS _cell")
            .selectExpr(*keep, *_AXES, "_reach", "_cell")
        )

    def _meet(self, frontier: DataFrame, level: DataFrame) -> DataFrame:
        """Join origins to the locations and cubes in their cells that overlap the search radius."""
        nodes = level.selectExpr(
            "_cell",
            "_inner",
            "_extent",
            *(f"{axis} AS _{axis}" for axis in _AXES),
            f"struct({', '.join(self.measures)}) AS found",
        )
        return frontier.join(nodes, "_cell").filter(f"{_DISTANCE} - _extent <= _reach")

    def _with_first_guess(self, k: int, eligible: str) -> DataFrame:
        """Return each location with a radius, ``_guess``, that contains ``k`` eligible neighbours.

        This upper bound comes from the location's neighbours along a Z-order curve within its own
        cell, and is null if that cell has too few.
        """
        locations = union_by_name(
            level.filter("_inner IS NULL") for level in self.levels
        ).selectExpr(
            "*",
            f"if({eligible} > 0, struct(x, y, z), NULL) AS _target",
            f"{sphere.z_order('latitude', 'longitude')} AS _curve",
        )
        window_clause = "IGNORE NULLS OVER (PARTITION BY _cell ORDER BY _curve, latitude, longitude)"
        neighbour_exprs = {
            f"_{window_func}{n}": f"{window_func}(_target, {n}) {window_clause}"
            for window_func in ("lag", "lead")
            for n in range(1, k + 1)
        }
        distances = ", ".join(
            "sqrt("
            + " + ".join(f"pow({axis} - {neighbour}.{axis}, 2)" for axis in _AXES)
            + ")"
            for neighbour in neighbour_exprs
        )
        neighbour_columns = (
            f"{position} AS {name}" for name, position in neighbour_exprs.items()
        )
        return locations.selectExpr("*", *neighbour_columns).selectExpr(
            *LOCATION_KEY,
            f"get(array_sort(array({distances})), {k - 1}) + {_TOLERANCE} AS _guess",
        )


def _cartesian_columns() -> list[str]:
    position = sphere.to_cartesian("latitude", "longitude")
    return [f"{value} AS {axis}" for axis, value in position.items()]


def _root_cell(radius: float, lat_offset: str = "", lon_offset: str = "") -> str:
    """Return SQL for a point's root cell, after offsetting it by cell fractions such as ``+0.5``.

    The globe is divided into latitude bands, and each band into cells at least two radii wide. A
    search therefore overlaps at most four cells, even at the poles and the antimeridian.
    """
    band_height = literal(math.degrees((2.0 * radius + 1.0) / sphere.EARTH_RADIUS))
    band = f"floor(latitude / {band_height} {lat_offset})"
    max_abs_latitude = f"least((abs({band} + 0.5D) + 1) * {band_height}, 90)"
    cells_per_band = f"greatest(floor(360 * cos(radians({max_abs_latitude})) / {band_height}) - 1, 1)"
    return f"xxhash64(scope, {band}, pmod(floor(longitude / 360 * {cells_per_band} {lon_offset}), {cells_per_band}))"


def _summarise_cubes(locations: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Aggregate locations by child cube, with a bounding sphere (``x``, ``y``, ``z``, ``_extent``)."""
    squared_diagonal = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in _AXES
    )
    return locations.groupBy("_cell", "_inner").agg(
        F.expr(f"sqrt({squared_diagonal}) / 2 + {_TOLERANCE}").alias("_extent"),
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _AXES),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def _descend(cubes: DataFrame, keep: Sequence[str]) -> DataFrame:
    return cubes.selectExpr(*keep, *_AXES, "_reach", "_inner AS _cell")

"""Spatial joins of points to containing or nearby polygons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import planar, wkt
from lodgelens.functions.sql import identifier, literal
from lodgelens.operators.grid import Grid
from lodgelens.operators.shards import Shards, estimate_rows_per_partition
from lodgelens.operators.sizing import (
    broadcast_if_small,
    is_small_input,
    repartition_to_cores,
)
from lodgelens.storage.scratch import checkpointed

# A cell with more points than this is hot. Only the top MAX_HOT_CELLS are salted; adaptive query
# execution (AQE) may split the rest.
MAX_POINTS_PER_CELL = 20_000
MAX_HOT_CELLS = 100_000

# Aliases for slab columns during a join, to avoid name collisions with point columns.
_SLAB_COLUMNS = {
    name: f"_{name}" for name in ("min_x", "min_y", "max_x", "max_y", "edges")
}


def parse_shapes(shapes: DataFrame) -> DataFrame:
    """Replace ``geometry_wkt`` with parsed ``pieces``, dropping empty and malformed geometries."""
    pieces_expr = f"explode({wkt.parse_polygons('geometry_wkt')}) AS pieces"
    return repartition_to_cores(shapes).selectExpr(
        "* EXCEPT (geometry_wkt)", pieces_expr
    )


def with_edges(parsed_shapes: DataFrame) -> DataFrame:
    """Replace ``pieces`` with ``edges``, using a generator so filters do not recompute them."""
    edges_expr = f"explode(array({planar.edges('pieces')})) AS edges"
    return parsed_shapes.selectExpr("* EXCEPT (pieces)", edges_expr)


def build_grid(shapes: DataFrame) -> Grid:
    """Fit a grid to the estimated extents of ``geometry_wkt`` without parsing the geometries."""
    return Grid.fit(shapes, *wkt.estimate_extent("geometry_wkt"))


@dataclass(frozen=True)
class PolygonIndex:
    """A grid-based spatial index of polygons split into horizontal slabs.

    Each slab stores the edges that intersect it, which is enough for a point-in-polygon test within
    its latitude range. A point falls in one cell and at most one slab per polygon, so a single left
    equi-join returns each match exactly once and preserves unmatched points. No row ids or
    re-aggregation are needed, so the points may be a stream. Spark broadcasts the slabs if they are
    small; otherwise both sides shuffle by cell. Hot cells are salted before the join or, for
    streams, split by AQE. ``cells`` holds the slabs keyed by cell once the index is checkpointed.
    """

    slabs: DataFrame
    grid: Grid
    cells: DataFrame | None = None

    @classmethod
    def build(cls, parsed_shapes: DataFrame, grid: Grid) -> PolygonIndex:
        """Index the output of ``parse_shapes``. Matching points get its non-geometry columns."""
        return cls(_split_into_slabs(with_edges(parsed_shapes)), grid)

    def checkpointed(self) -> PolygonIndex:
        """Return a checkpointed copy of the index for reuse across joins."""
        grid = Grid(checkpointed(self.grid.tiles))
        return PolygonIndex(self.slabs, grid, checkpointed(grid.cover(self.slabs)))

    def containing(
        self, points: DataFrame, on: Sequence[str], grouped: bool = False
    ) -> DataFrame:
        """Left-join points (``longitude``, ``latitude``) to the shapes that strictly contain them.

        Shapes must also match the point on the join keys ``on``. With ``grouped`` (batch only),
        points that share those keys are co-located in as few partitions as their count allows, so a
        write partitioned by the same keys needs no extra shuffle.
        """
        contains_condition = f"""latitude >= _min_y AND latitude < _max_y
            AND longitude > _min_x AND longitude < _max_x
            AND {planar.strictly_contains("_edges", "longitude", "latitude")}"""
        index = self.checkpointed() if grouped and not self.cells else self
        return index._left_join(points, on, contains_condition, grouped=grouped)

    def near(
        self, points: DataFrame, on: Sequence[str], max_distance: float
    ) -> DataFrame:
        """Left-join points to the shapes whose boundary is within ``max_distance`` degrees.

        A shape can match more than once; the minimum ``distance`` is the distance to the shape.
        """
        margin_sql = literal(max_distance)
        distance = planar.distance_to_edges("_edges", "longitude", "latitude")
        near_condition = f"""latitude >= _min_y - {margin_sql} AND latitude <= _max_y + {margin_sql}
            AND longitude >= _min_x - {margin_sql} AND longitude <= _max_x + {margin_sql}
            AND {distance} <= {margin_sql}"""
        return self._left_join(
            points, on, near_condition, max_distance, [f"{distance} AS distance"]
        )

    def _left_join(
        self,
        points: DataFrame,
        on: Sequence[str],
        condition: str,
        margin: float = 0.0,
        extra_exprs: Sequence[str] = (),
        grouped: bool = False,
    ) -> DataFrame:
        point_cells = self.grid.place(points, "longitude", "latitude")
        slab_cells = (
            self.grid.cover(self.slabs, margin)
            if margin or not self.cells
            else self.cells
        )
        may_be_skewed = not (points.isStreaming or is_small_input(points))
        join_keys = ["_cell"]
        if grouped:
            point_cells, slab_cells = _assign_shards(
                point_cells, slab_cells, on, may_be_skewed
            )
            join_keys.append("_shard")
        elif may_be_skewed:
            point_cells, slab_cells = salt_hot_cells(
                point_cells, slab_cells, point_cells.groupBy("_cell").count()
            )
        key_aliases = {key: f"_shape_{key}" for key in (*join_keys, *on)}
        point_cells = point_cells.drop("_tile")
        slab_cells = slab_cells.drop("_tile").withColumnsRenamed(
            key_aliases | _SLAB_COLUMNS
        )
        key_condition = " AND ".join(
            f"{key} = {alias}" for key, alias in key_aliases.items()
        )
        joined = point_cells.join(
            slab_cells, F.expr(f"{key_condition} AND {condition}"), "left"
        )
        temp_columns = ", ".join(
            [*join_keys, *key_aliases.values(), *_SLAB_COLUMNS.values()]
        )
        return joined.selectExpr(f"* EXCEPT ({temp_columns})", *extra_exprs)


def salt_hot_cells(
    point_cells: DataFrame, slab_cells: DataFrame, cell_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot ``_cell`` keys: give each point one salt and replicate the slabs for every salt.

    ``cell_counts`` (points per cell) costs an extra pass over the coordinates, combined map-side. A
    point joins to the same slabs under any salt, and its salt is stable across task retries.
    """
    oversized_cells = cell_counts.filter(F.col("count") > MAX_POINTS_PER_CELL)
    hot_cells = oversized_cells.orderBy(F.desc("count"), "_cell").limit(MAX_HOT_CELLS)
    hot_cells = checkpointed(
        hot_cells.selectExpr("_cell", f"ceil(count / {MAX_POINTS_PER_CELL}) AS _names")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(F.broadcast(hot_cells), "_cell", "left").withColumn(
            "_number", salt
        )
        salted_key = F.struct("_cell", F.coalesce("_number", F.lit(0)).alias("_number"))
        return salted.withColumn("_cell", salted_key).select(
            *map(identifier, df.columns)
        )

    point_salt = F.pmod(
        F.xxhash64("longitude", "latitude", F.spark_partition_id()), F.col("_names")
    )
    return add_salt(point_cells, point_salt), add_salt(
        slab_cells, F.expr("explode_outer(sequence(0L, _names - 1))")
    )


def _assign_shards(
    point_cells: DataFrame,
    slab_cells: DataFrame,
    on: Sequence[str],
    may_be_skewed: bool,
) -> tuple[DataFrame, DataFrame]:
    """Co-partition the points and slabs of each cell into one ``_shard`` of their group.

    Slabs are dropped from tiles where their group has no points. The rest count towards the shard
    size, so each shard's build side stays small enough for a hash join regardless of the total slab
    count. The join then does not need to sort the points.
    """
    tile_keys = ["_tile", *on]
    point_counts = checkpointed(point_cells.groupBy("_cell", *tile_keys).count())
    occupied_tiles = broadcast_if_small(
        slab_cells.groupBy(*tile_keys)
        .count()
        .join(point_counts, tile_keys, "left_semi")
    )
    slab_cells = slab_cells.join(occupied_tiles, tile_keys, "left_semi")
    shards = Shards.fit(
        point_counts.drop("_cell").unionByName(occupied_tiles),
        on,
        estimate_rows_per_partition(point_cells),
    )
    if may_be_skewed:
        cell_counts = point_counts.groupBy("_cell").agg(F.sum("count").alias("count"))
        point_cells, slab_cells = salt_hot_cells(point_cells, slab_cells, cell_counts)
    return shards.deal(point_cells, "_cell"), shards.deal(slab_cells, "_cell").hint(
        "shuffle_hash"
    )


def _split_into_slabs(shapes: DataFrame) -> DataFrame:
    """Split each shape into O(sqrt(n)) slabs of O(sqrt(n)) edges to balance build and probe cost."""
    bbox = planar.bounds("edges")
    shapes_with_bounds = shapes.selectExpr(
        "*",
        f"{bbox['min_y']} AS _bottom",
        f"{bbox['max_y']} AS _top",
        "int(ceil(sqrt(size(edges)) / 2)) AS _slabs",
    )
    slab_height = "(_top - _bottom) / _slabs"
    slabs = shapes_with_bounds.selectExpr(
        "* EXCEPT (_bottom, _top, _slabs)",
        f"""inline(transform(sequence(1, _slabs), i -> struct(
            _bottom + (i - 1) * ({slab_height}) AS min_y,
            if(i = _slabs, _top, _bottom + i * ({slab_height})) AS max_y)))""",
    )
    slab_bbox = planar.bounds("own")
    return slabs.selectExpr(
        "* EXCEPT (edges)",
        f"""inline(transform(array(filter(edges, e -> e.y2 >= min_y AND e.y1 <= max_y)), own ->
            struct({slab_bbox["min_x"]} AS min_x, {slab_bbox["max_x"]} AS max_x, own AS edges)))""",
    )

"""A longitude/latitude grid index that turns a point-in-bounding-box join into an equi-join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sql import literal

TILES_PER_DEGREE = 4
# Target cell width as a multiple of the typical item width. MAX_CELLS_PER_ITEM prevents a single
# tiny item from splitting its tile into too many cells.
CELL_WIDTHS = 1.5
MAX_CELLS_PER_ITEM = 8

# Stride for tile ids. Must exceed the number of tiles in 360 degrees of longitude.
_SPAN = 400 * TILES_PER_DEGREE
_SPLITS = "coalesce(_splits, 1L)"


@dataclass(frozen=True)
class Grid:
    """An adaptive global grid of quarter-degree tiles, each subdivided according to its items.

    A downtown tract can be a thousand times narrower than a desert tract, so no single cell size
    suits both. ``tiles`` contains only the subdivided tiles. It is always safe to broadcast, since
    there are at most about a million tiles of 16 bytes each.
    """

    tiles: DataFrame

    @classmethod
    def fit(cls, items: DataFrame, x: str, y: str, width: str) -> Grid:
        """Build a grid whose cells are slightly wider than the typical item in their tile.

        An item then covers only a few cells, regardless of item density or duplicates.
        """
        extents = items.selectExpr(
            f"inline(array(struct({x} AS x, {y} AS y, {width} AS width)))"
        )
        depth_by_width = f"-avg(log2(width * {CELL_WIDTHS * TILES_PER_DEGREE}))"
        depth_by_count = f"log2(count(*) * {MAX_CELLS_PER_ITEM}) / 2"
        tiles = (
            extents.filter(
                "abs(x) <= 180 AND abs(y) <= 90 AND width > 0 AND width < 360"
            )
            .groupBy(F.expr(_tile_id(_tile("x"), _tile("y"))).alias("_tile"))
            .agg(
                F.expr(f"int(round(least({depth_by_width}, {depth_by_count})))").alias(
                    "halvings"
                )
            )
            .filter("halvings > 0")
        )
        # Use a power of two so that cell boundaries align exactly with tile boundaries.
        return cls(tiles.selectExpr("_tile", "shiftleft(1L, halvings) AS _splits"))

    def place(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Add the ids of the ``_cell`` and ``_tile`` that contain each point."""
        cell_id = _cell_id(_cell(x), _cell(y))
        tile_id = _tile_id(_tile(x), _tile(y))
        return self._with_tile(points, _tile(x), _tile(y)).selectExpr(
            "* EXCEPT (_tile, _splits)", f"{cell_id} AS _cell", f"{tile_id} AS _tile"
        )

    def cover(self, boxes: DataFrame, margin: float = 0.0) -> DataFrame:
        """Explode each box (``min_x`` .. ``max_y``) into one row per ``_cell`` within ``margin``.

        Each row also includes the cell's ``_tile``.
        """
        tile_exprs, cell_exprs = [], []
        for axis, limit in (("x", 180), ("y", 90)):
            low, high = (
                f"least(greatest({bound}, -{limit}), {limit})"
                for bound in (
                    f"min_{axis} - {literal(margin)}",
                    f"max_{axis} + {literal(margin)}",
                )
            )
            first_cell = f"greatest({_cell(low)}, _tile_{axis} * {_SPLITS})"
            last_cell = f"least({_cell(high)}, (_tile_{axis} + 1) * {_SPLITS} - 1)"
            tile_exprs.append(
                f"explode(sequence({_tile(low)}, {_tile(high)})) AS _tile_{axis}"
            )
            cell_exprs.append(
                f"explode(sequence({first_cell}, {last_cell})) AS _{axis}"
            )
        return (
            self._with_tile(boxes.selectExpr("*", *tile_exprs), "_tile_x", "_tile_y")
            .selectExpr("*", *cell_exprs)
            .selectExpr(
                "* EXCEPT (_tile, _splits, _tile_x, _tile_y, _x, _y)",
                f"{_cell_id('_x', '_y')} AS _cell",
                f"{_tile_id('_tile_x', '_tile_y')} AS _tile",
            )
        )

    def _with_tile(self, df: DataFrame, tile_x: str, tile_y: str) -> DataFrame:
        join_condition = F.expr(f"_tile = {_tile_id(tile_x, tile_y)}")
        return df.join(F.broadcast(self.tiles), join_condition, "left")


def _tile_id(tile_x: str, tile_y: str) -> str:
    return f"({_SPAN} * {tile_x} + {tile_y})"


def _cell_id(cell_x: str, cell_y: str) -> str:
    """Return SQL for a unique cell id: its global index, offset past all coarser resolutions."""
    stride = f"({_SPAN} * {_SPLITS})"
    return f"({stride} * ({stride} + {cell_x}) + {cell_y})"


def _tile(degrees: str) -> str:
    return f"floor({degrees} * {TILES_PER_DEGREE})"


def _cell(degrees: str) -> str:
    return f"floor({degrees} * ({TILES_PER_DEGREE} * {_SPLITS}))"

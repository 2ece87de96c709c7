"""Census tract geometry and adjacency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import planar, wkt
from lodgelens.operators.polygon_join import parse_shapes, with_edges
from lodgelens.operators.sizing import repartition_to_cores

# Join key that identifies a segment regardless of ring orientation.
_SEGMENT_KEY = ["west", "east", "south", "north", "rises_eastwards", "shape_set"]


def describe_polygons(shapes: DataFrame) -> DataFrame:
    """Report each shape's WKT parse status, polygon, hole and point counts, bounds and area."""
    parsed = repartition_to_cores(shapes).selectExpr(
        "shape_set",
        "geoid AS tract_geoid",
        f"{wkt.is_empty('geometry_wkt')} AS is_empty",
        f"explode_outer({wkt.parse_polygons('geometry_wkt')}) AS pieces",
    )
    return parsed.withColumn("edges", F.expr(planar.edges("pieces"))).selectExpr(
        "shape_set",
        "tract_geoid",
        "if(pieces IS NOT NULL, 'ok', if(is_empty, 'empty', 'unreadable')) AS status",
        "array_size(pieces) AS piece_count",
        "array_size(flatten(pieces)) - array_size(pieces) AS hole_count",
        "array_size(edges) + array_size(flatten(pieces)) AS point_count",
        *(f"{bound} AS {name}" for name, bound in planar.bounds("edges").items()),
        f"{planar.area('pieces')} AS area",
    )


def compute_adjacency(shapes: DataFrame) -> DataFrame:
    """Return the pairs of tracts that share a border segment, with the shared border length.

    Adjacent tracts share vertices, so this is an equi-join on segments and non-adjacent tracts are
    never compared.
    """
    segments = _extract_segments(shapes).distinct()
    length = F.hypot(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    return (
        segments.withColumnRenamed("geoid", "geoid_a")
        .join(segments.withColumnRenamed("geoid", "geoid_b"), _SEGMENT_KEY)
        .filter("geoid_a < geoid_b")
        .groupBy("shape_set", "geoid_a", "geoid_b")
        .agg(
            F.count("*").alias("shared_segments"), F.sum(length).alias("border_length")
        )
    )


def find_adjacent_tracts(shapes: DataFrame, tracts: DataFrame) -> DataFrame:
    """Find each ``neighbour`` of the given ``tracts``, keyed by ``shape_set`` and ``geoid``."""
    target_segments = _extract_segments(
        shapes.join(tracts, ["shape_set", "geoid"], "left_semi")
    ).distinct()
    return (
        _extract_segments(shapes)
        .withColumnRenamed("geoid", "neighbour")
        .join(target_segments, _SEGMENT_KEY)
        .filter("neighbour != geoid")
        .select("shape_set", "geoid", "neighbour")
        .distinct()
    )


def _extract_segments(shapes: DataFrame) -> DataFrame:
    distinct_shapes = shapes.select("shape_set", "geoid", "geometry_wkt").distinct()
    return (
        with_edges(parse_shapes(distinct_shapes))
        .select("shape_set", "geoid", F.inline("edges"))
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr(
            "shape_set",
            "geoid",
            "least(x1, x2) AS west",
            "greatest(x1, x2) AS east",
            "y1 AS south",
            "y2 AS north",
            "x1 < x2 AND y1 < y2 AS rises_eastwards",
        )
    )

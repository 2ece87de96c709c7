import math
import random
from itertools import pairwise, product

from pyspark.sql import functions as F

from lodgelens.operators.polygon_join import PolygonIndex, build_grid, parse_shapes
from lodgelens.schemas import create_small_df
from tests.builders import multipolygon_wkt, make_square
from tests.comparison import assert_same_rows

POINT_SCHEMA = {"layer": "string", "longitude": "double", "latitude": "double"}


def build_polygon_index(spark, shapes) -> PolygonIndex:
    rows = [
        ("a", shape_id, multipolygon_wkt(*polygons))
        for shape_id, polygons in enumerate(shapes)
    ]
    shapes_df = create_small_df(
        spark, rows, {"layer": "string", "shape": "int", "geometry_wkt": "string"}
    )
    return PolygonIndex.build(parse_shapes(shapes_df), build_grid(shapes_df))


def random_concave_ring(rng: random.Random, step: float):
    """Return a random concave ring with vertices snapped to a grid so that arithmetic is exact."""
    x, y = rng.randint(-12, 12), rng.randint(-12, 12)
    polar_coords = [(rng.uniform(4, 12), i * math.tau / 12) for i in range(12)]
    vertices = [
        (x + r * math.cos(angle), y + r * math.sin(angle)) for r, angle in polar_coords
    ]
    return [(round(px) * step, round(py) * step) for px, py in [*vertices, vertices[0]]]


def distance(polygons, x: float, y: float) -> float:
    edge_distances = []
    for ring in (ring for rings in polygons for ring in rings):
        for a, b in pairwise(complex(px - x, py - y) for px, py in ring):
            edge_fraction = min(max((-a / (b - a)).real, 0), 1) if a != b else 0
            edge_distances.append(abs(a + edge_fraction * (b - a)))
    return min(edge_distances)


def contains_by_winding_number(polygons, x: float, y: float) -> bool:
    """Check strict containment by winding number, as a reference independent of ray casting."""

    def encloses_point(ring) -> bool:
        angles = [math.atan2(py - y, px - x) for px, py in ring]
        return (
            abs(sum(math.remainder(b - a, math.tau) for a, b in pairwise(angles)))
            > math.pi
        )

    is_inside = any(
        encloses_point(exterior) and not any(map(encloses_point, holes))
        for exterior, *holes in polygons
    )
    return is_inside and distance(polygons, x, y) > 1e-12


def test_containment_is_strict_on_concave_holed_and_overlapping_shapes(spark):
    step, rng = 1 / 32, random.Random(1)
    shapes = [[[random_concave_ring(rng, step)]] for _ in range(25)] + [
        [
            [make_square(-0.5, -0.5, 1), make_square(-0.25, -0.25, 0.5)],
            [make_square(-0.125, -0.125, 0.25)],
        ],
        [[make_square(0, 0, 0.25)], [make_square(0.125, 0.125, 0.25)]],
        [[make_square(-6, -6, 6.5)]],
    ]
    points = [(x * step, y * step) for x, y in product(range(-26, 27), repeat=2)]
    expected = [("b", 0.0, 0.0, None)]
    for point in points:
        matches = [
            shape_id
            for shape_id, polygons in enumerate(shapes)
            if contains_by_winding_number(polygons, *point)
        ]
        expected += [("a", *point, shape_id) for shape_id in matches or [None]]
    points_df = create_small_df(
        spark, [("b", 0.0, 0.0), *(("a", *point) for point in points)], POINT_SCHEMA
    )
    assert_same_rows(
        build_polygon_index(spark, shapes).containing(points_df, ["layer"]), expected
    )


def test_containment_at_latitude_and_longitude_bounds(spark):
    index = build_polygon_index(
        spark, [[[make_square(179, 89, 2)]], [[make_square(-181, -91, 2)]]]
    )
    points_df = create_small_df(
        spark, [("a", 180.0, 90.0), ("a", -180.0, -90.0)], POINT_SCHEMA
    )
    actual_df = index.containing(points_df, ["layer"]).select("latitude", "shape")
    assert dict(actual_df.collect()) == {90: 0, -90: 1}


def test_near_finds_all_boundaries_within_radius(spark):
    rng = random.Random(2)
    shapes = [[[random_concave_ring(rng, 1 / 64)]] for _ in range(20)]
    points = [(rng.uniform(-0.5, 0.5), rng.uniform(-0.5, 0.5)) for _ in range(200)]
    expected = [
        (*point, shape_id, dist)
        for point in points
        for shape_id, polygons in enumerate(shapes)
        if (dist := distance(polygons, *point)) <= 0.05
    ]
    points_df = create_small_df(
        spark, [("a", *point) for point in points], POINT_SCHEMA
    )
    matches_df = (
        build_polygon_index(spark, shapes)
        .near(points_df, ["layer"], 0.05)
        .filter("shape IS NOT NULL")
    )
    assert_same_rows(
        matches_df.groupBy("longitude", "latitude", "shape").min("distance"), expected
    )


def test_aqe_splits_skewed_cell_across_tasks(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    points_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "'a' AS layer",
        "0.1D + rand(1) * if(id % 3 = 0, 0.001, 7) AS longitude",
        "0.1D + rand(2) * if(id % 3 = 0, 0.001, 7) AS latitude",
    )
    index = build_polygon_index(
        spark, [[[make_square(x, y, 1)]] for x, y in product(range(8), repeat=2)]
    )
    match_count_df = index.containing(points_df, ["layer"]).agg(F.count("shape"))
    assert match_count_df.collect() == [(30_000,)]
    match_count_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_skewed_cell_is_spread_across_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    points_df = spark.range(0, 450_000, numPartitions=8).selectExpr(
        "'a' AS layer",
        "0.1D + rand(1) * if(id % 3 = 0, 0.001, 7) AS longitude",
        "0.1D + rand(2) * if(id % 3 = 0, 0.001, 7) AS latitude",
    )
    index = build_polygon_index(
        spark, [[[make_square(x, y, 1)]] for x, y in product(range(8), repeat=2)]
    )
    joined_df = index.containing(points_df, ["layer"]).withColumn(
        "task", F.spark_partition_id()
    )
    is_correct = F.expr("shape = 8 * floor(longitude) + floor(latitude)")
    partition_counts = (
        joined_df.groupBy("task").agg(F.count("*"), F.count_if(is_correct)).collect()
    )
    assert (
        sum(total for _, total, _ in partition_counts)
        == sum(correct for *_, correct in partition_counts)
        == 450_000
    )
    assert max(total for _, total, _ in partition_counts) < 450_000 / 6

"""Planar geometry on parsed polygons (see ``wkt``) and their edge arrays.

An edge is ``struct<x1, y1, x2, y2, piece>``. Edges start at their lower endpoint, so adjacent
polygons use identical arithmetic for a point near a shared boundary and only one contains it.
"""


def edges(polygons: str) -> str:
    """Extract the edges of all rings. ``piece`` is a hash identifying each polygon in a geometry."""
    edge_template = """if(ring[i + 1] <= ring[i + 3],
        struct(ring[i] AS x1, ring[i + 1] AS y1, ring[i + 2] AS x2, ring[i + 3] AS y2, {0}),
        struct(ring[i + 2] AS x1, ring[i + 3] AS y1, ring[i] AS x2, ring[i + 1] AS y2, {0}))"""
    edge = edge_template.format("xxhash64(piece_number) AS piece")
    ring_edges = f"transform(sequence(0, size(ring) - 4, 2), i -> {edge})"
    polygon_edges = f"flatten(transform(rings, ring -> {ring_edges}))"
    return f"flatten(transform({polygons}, (rings, piece_number) -> {polygon_edges}))"


def bounds(edge_array: str) -> dict[str, str]:
    """Return the edges' bounding box as ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return {
        "min_x": f"least(array_min({edge_array}.x1), array_min({edge_array}.x2))",
        "min_y": f"array_min({edge_array}.y1)",
        "max_x": f"greatest(array_max({edge_array}.x1), array_max({edge_array}.x2))",
        "max_y": f"array_max({edge_array}.y2)",
    }


def area(polygons: str) -> str:
    """Compute the area, excluding holes, with the shoelace formula.

    Coordinates are taken relative to each ring's first vertex to preserve precision for small areas.
    """
    ring_area = """abs(aggregate(sequence(2, size(ring) - 4, 2), 0D, (twice, i) -> twice
        + (ring[i] - ring[0]) * (ring[i + 3] - ring[1])
        - (ring[i + 2] - ring[0]) * (ring[i + 1] - ring[1]))) / 2"""
    signed_areas = (
        f"transform(rings, (ring, place) -> if(place = 0, 1, -1) * {ring_area})"
    )
    return f"aggregate(flatten(transform({polygons}, rings -> {signed_areas})), 0D, (a, b) -> a + b)"


def _cross_product(x: str, y: str) -> str:
    """Return the cross product: positive if the point is left of edge ``e``, zero if collinear."""
    return f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"


def strictly_contains(edge_array: str, x: str, y: str) -> str:
    """Test whether the point is inside a polygon and not on any edge.

    Uses eastward ray casting, so only edges spanning the point's y coordinate are needed. Each
    crossing XORs the polygon's hash into the accumulator, and the hashes cancel unless a polygon is
    crossed an odd number of times. A point on an edge sets the accumulator to null, which
    propagates. Most edges need only a bounding box check.
    """
    return f"""coalesce(aggregate({edge_array}, 0L, (entered, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR {x} > greatest(e.x1, e.x2) THEN entered
        WHEN {x} < least(e.x1, e.x2) THEN if({y} < e.y2, entered ^ e.piece, entered)
        WHEN {_cross_product(x, y)} = 0 THEN NULL
        WHEN {y} < e.y2 AND {_cross_product(x, y)} > 0 THEN entered ^ e.piece
        ELSE entered END) != 0, false)"""


def distance_to_edges(edge_array: str, x: str, y: str) -> str:
    """Compute the minimum distance from the point to any edge."""
    dx = "(e.x2 - e.x1)"
    dy = "(e.y2 - e.y1)"
    px = f"({x} - e.x1)"
    py = f"({y} - e.y1)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped_projection = f"least(greatest({projection}, 0D), 1D)"
    distance = (
        f"hypot({px} - {clamped_projection} * {dx}, {py} - {clamped_projection} * {dy})"
    )
    return f"array_min(transform({edge_array}, e -> {distance}))"


def intersects_box(
    edge_array: str, west: str, south: str, east: str, north: str
) -> str:
    """Test whether the geometry intersects the box, including their boundaries.

    Either an edge intersects the box, or the geometry fully contains the box.
    """
    cross_products = ", ".join(
        _cross_product(x, y) for x in (west, east) for y in (south, north)
    )
    return f"""(exists({edge_array}, e ->
            e.y1 <= {north} AND e.y2 >= {south}
            AND least(e.x1, e.x2) <= {east} AND greatest(e.x1, e.x2) >= {west}
            AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0)
        OR {strictly_contains(edge_array, west, south)})"""

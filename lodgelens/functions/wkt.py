"""Parse POLYGON and MULTIPOLYGON well-known text (WKT) into nested arrays.

A parsed geometry is an array of polygons. Each polygon is an array of rings: the exterior ring
followed by its holes. Each ring is an array ``[x0, y0, x1, y1, ..., x0, y0]``.
"""

# WKT grammar. Numeric tokens are validated later by the cast. Possessive quantifiers prevent
# regex stack overflows on long rings.
_NUMBER = r"[-+.0-9eE]++"
_POINT = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\s*+\({_POINT}(?:,{_POINT}){{3,}}+\)\s*+"
_POLYGON = rf"\s*+\({_RING}(?:,{_RING})*+\)\s*+"
_MULTIPOLYGON = rf"\s*+\({_POLYGON}(?:,{_POLYGON})*+\)\s*+"
_GEOMETRY = rf"\A\s*+(?:(?i:POLYGON){_POLYGON}|(?i:MULTIPOLYGON){_MULTIPOLYGON})\z"


def is_empty(wkt: str) -> str:
    """True for null text and for ``POLYGON EMPTY`` and its like."""
    return rf"({wkt} IS NULL OR {wkt} RLIKE r'(?i)\A\s*(?:(?:MULTI)?POLYGON\s*)?EMPTY\s*\z')"


def parse_polygons(wkt: str) -> str:
    """Parse WKT into a one-geometry array. Empty or invalid WKT yields null or an empty array.

    Use with ``explode`` or ``explode_outer``. Catalyst inlines a projected expression into every
    filter on it, but never inlines generator output, so each string is parsed exactly once.
    """
    normalized_wkt = rf"regexp_replace({wkt}, r'[\t-\r]', ' ')"
    polygon_texts = rf"split({normalized_wkt}, r', *+\( *+(?=\()')"
    ring_texts = r"regexp_extract_all(piece_text, r'\(([^()]++)\)', 1)"
    coordinates = "array_remove(split(replace(ring_text, ',', ' '), ' '), '')"
    rings = f"transform({ring_texts}, ring_text -> try_cast({coordinates} AS array<double>))"
    polygons = f"transform({polygon_texts}, piece_text -> {rings})"
    # An unparseable coordinate makes array_contains return null, which also rejects the ring.
    is_valid_ring = """ring[0] = ring[size(ring) - 2] AND ring[1] = ring[size(ring) - 1]
        AND NOT array_contains(ring, double('inf')) AND NOT array_contains(ring, double('-inf'))"""
    return f"""filter(
        if({wkt} RLIKE r'{_GEOMETRY}', array({polygons}), NULL),
        parsed -> forall(flatten(parsed), ring -> {is_valid_ring}))"""


def estimate_extent(wkt: str) -> tuple[str, str, str]:
    """Estimate a geometry's x, y and width without fully parsing it.

    Returns the first vertex and its distance to a vertex halfway through the WKT string. The
    estimate is only used to size a grid and does not affect results.
    """

    def extract_point_after(position: str) -> list[str]:
        text = f"substr({wkt}, {position}, 120)"
        pattern = rf"[(,]\s*+({_NUMBER})\s++({_NUMBER})"
        return [
            f"try_cast(regexp_extract({text}, r'{pattern}', {i}) AS double)"
            for i in (1, 2)
        ]

    x, y = extract_point_after("1")
    mid_x, mid_y = extract_point_after(f"int(octet_length({wkt}) / 2)")
    return x, y, f"hypot({mid_x} - {x}, {mid_y} - {y})"

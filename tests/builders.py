"""Builders for small test inputs. All places, listings, hosts and permits are fictional."""

import csv
import io
import struct
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.silver import Geography
from lodgelens.schemas import INPUT_SCHEMAS, Schema

Ring = Sequence[tuple[float, float]]

MARCH = date(2025, 3, 1)
JUNE = date(2025, 6, 1)
SEPTEMBER = date(2025, 9, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def make_arrow_table(rows: Iterable[Mapping], schema: Schema) -> pa.Table:
    """Build an Arrow table with exactly the given schema, filling missing fields with null."""
    fields = {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, INPUT_SCHEMAS[table_name]))


def record(listing_id: int | str | None, **changes) -> dict:
    """Build a valid raw listing record in the western tract of ``make_two_tract_geography``."""
    fields = {
        "id": listing_id,
        "last_scraped": "2025-03-02",
        "host_id": 1,
        "neighbourhood_cleansed": "Quay",
        "latitude": 0.5,
        "longitude": 0.5,
        "room_type": "Private room",
        "accommodates": 2,
        "number_of_reviews": 10,
        "city": "ashby",
        "snapshot_date": MARCH,
    } | changes
    return {
        name: (
            str(value)
            if isinstance(value, int | float) and name != "delivery_id"
            else value
        )
        for name, value in fields.items()
    }


def make_square(x: float, y: float, side: float) -> Ring:
    """Return a square as a closed clockwise ring with its south-western corner at (x, y)."""
    return [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]


def polygon_wkt(*rings: Ring) -> str:
    return f"POLYGON {_rings_wkt(rings)}"


def multipolygon_wkt(*polygons: Sequence[Ring]) -> str:
    return f"MULTIPOLYGON ({', '.join(map(_rings_wkt, polygons))})"


def _rings_wkt(rings: Sequence[Ring]) -> str:
    ring_texts = (", ".join(f"{x!r} {y!r}" for x, y in ring) for ring in rings)
    return "(" + ", ".join(f"({text})" for text in ring_texts) + ")"


def make_two_tract_geography(spark: SparkSession) -> Geography:
    """Build two adjacent unit-square tracts (incomes 40,000 and 90,000) shared by two cities."""
    tracts = {"01001000100": (0, "40000"), "01001000200": (1, "90000")}
    shape_rows = [
        {
            "geoid": geoid,
            "shape_set": "state",
            "geometry_wkt": polygon_wkt(make_square(x, 0, 1)),
        }
        for geoid, (x, _) in tracts.items()
    ]
    income_rows = [
        {"geo_id": f"1400000US{geoid}", "income_file": "census", "b19013_001e": income}
        for geoid, (_, income) in tracts.items()
    ]
    city_rows = [
        {"city": city, "city_code": code, "shape_set": "state", "income_file": "census"}
        for city, code in (("ashby", "ASH"), ("birkmoor", "BM"))
    ]
    return Geography(
        make_input_df(spark, "tract_shapes", shape_rows),
        make_input_df(spark, "tract_income_raw", income_rows),
        make_input_df(spark, "city_sources", city_rows),
    )


def csv_text(
    rows: Iterable[Sequence], line_end: str = "\n", quote_all: bool = False
) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def make_shp_bytes(shapes: Sequence[Sequence[Ring]], shape_type: int = 5) -> bytes:
    """Serialize shapes as a .shp file. A shape without rings is written as a null shape."""
    body = b""
    for record_number, rings in enumerate(shapes, start=1):
        points = [point for ring in rings for point in ring]
        content = struct.pack("<i", 0)
        if rings:
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            content = struct.pack("<i32xii", shape_type, len(rings), len(points))
            content += struct.pack(f"<{len(rings)}i", *ring_offsets)
            content += b"".join(struct.pack("<dd", *point) for point in points)
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    return struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body


def make_dbf_bytes(tracts: Sequence[tuple[str, int | str]]) -> bytes:
    """Serialize tracts as a dBASE table with GEOID and ALAND fields."""
    fields = struct.pack("11sc4xB15x11sc4xB15x", b"GEOID", b"C", 12, b"ALAND", b"N", 14)
    header = struct.pack("<B3xIHH20x", 3, len(tracts), 33 + len(fields), 27)
    records = "".join(f" {geoid:<12}{aland:>14}" for geoid, aland in tracts)
    return header + fields + b"\r" + records.encode()

"""A full set of synthetic input tables covering as many edge cases as possible.

City names need escaping in paths and SQL. The data is skewed: a third of the listings share one
host, and another third share one building. Many points lie on tract boundaries, any value may be
malformed, and some rows are duplicated.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from lodgelens.schemas import INPUT_SCHEMAS, LISTING_FILE_COLUMNS, ROOM_TYPES
from tests import builders
from tests.builders import multipolygon_wkt, polygon_wkt, make_square

# A power of two, so points on tract boundaries are exact in floating point.
TRACT_SIDE_DEGREES = 1 / 256
CITIES = {"São Brás/Norte": "SB", "007": "all", "it's a=b 100%": "x-1", "nowhere": "NW"}
SNAPSHOT_DATES = [
    date(2024, 9, 5),
    date(2024, 12, 1),
    date(2025, 9, 1),
    date(2025, 9, 28),
]
DIRTY_NUMERIC_VALUES = [
    None,
    None,
    "",
    " 7 ",
    "n/a",
    "NaN",
    "1e999",
    "12d",
    "0x1p3",
    "3,5",
    "6.1E+17",
    "-4",
]
EDGE_CASE_TEXTS = [
    'A "quiet", sunny loft',
    "back\\slash",
    "two\nlines",
    "two\r\nlines",
    " 海の家 ",
    None,
]


def write_tables(folder: Path, empty: bool = False) -> Path:
    """Write all input tables to the folder as Parquet, with no rows if ``empty`` is set."""
    tables = {} if empty else _generate_tables(random.Random(7))
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = builders.make_arrow_table(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return folder


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    snapshots = list(product([*CITIES, "unsourced"], SNAPSHOT_DATES))
    city_a, city_b = list(CITIES)[:2]
    delivery_snapshots = [
        (city_a, SNAPSHOT_DATES[2]),
        (city_a, SNAPSHOT_DATES[2]),
        (city_b, date(2026, 1, 2)),
        snapshots[12],
    ]
    file_snapshots = [(city, date(2026, 3, day)) for city in CITIES for day in (1, 2)]
    return {
        "listings_raw": [
            row for snapshot in snapshots for row in _records(rng, *snapshot)
        ],
        "listing_deliveries": [
            {**row, "delivery_id": delivery_id, "sent_at": _random_timestamp(rng)}
            for delivery_id, snapshot in enumerate(delivery_snapshots)
            for row in _records(rng, *snapshot)
        ],
        "listing_files": [
            _make_listing_file(rng, i, *snapshot)
            for i, snapshot in enumerate(file_snapshots * 2, -2)
        ],
        "snapshot_manifest": [
            {"city": city, "snapshot_date": day}
            for city, day in snapshots[1:] + file_snapshots[1:]
        ],
        "tract_shapes": _make_shapes("new", 0)
        + _make_shapes("old", TRACT_SIDE_DEGREES / 2),
        "tract_shapefiles": _make_shapefiles(),
        "tract_income_raw": [
            line for city in CITIES for line in _make_income_lines(rng, city)
        ],
        "city_sources": [
            dict(zip(INPUT_SCHEMAS["city_sources"], (city, code, "new", "old", city)))
            for city, code in CITIES.items()
        ],
    }


def _records(rng: random.Random, city: str, snapshot_date: date) -> list[dict]:
    rows = []
    for index in rng.choices(range(70), k=80):
        listing_rng = random.Random(index)
        x, y = [
            (1.3, 1.7),
            (listing_rng.randrange(-1, 12) / 2, listing_rng.randrange(-1, 12) / 2),
            (listing_rng.uniform(-2, 6), listing_rng.uniform(0, 5)),
        ][index % 3]
        row = builders.record(
            2**63 - 1 - index if index % 5 == 0 else index - 3,
            city=city,
            snapshot_date=snapshot_date,
            last_scraped=str(snapshot_date + timedelta(rng.randrange(2))),
            listing_name=listing_rng.choice(EDGE_CASE_TEXTS),
            description=listing_rng.choice(EDGE_CASE_TEXTS),
            host_id=(
                1
                if listing_rng.random() < 1 / 3
                else index // 2 + (rng.random() < 0.02)
            ),
            neighbourhood=listing_rng.choice([" Typed ", None]),
            neighbourhood_cleansed=listing_rng.choice(
                ["Quay", "quay ", "QUAY", "Öst", "", None]
            ),
            longitude=x * TRACT_SIDE_DEGREES,
            latitude=None if city == "nowhere" else y * TRACT_SIDE_DEGREES,
            room_type=listing_rng.choice(
                [*ROOM_TYPES[:2], *ROOM_TYPES[:2], "Tent", None]
            ),
            accommodates=listing_rng.randint(1, 6),
            price=f"${rng.randrange(40, 1500):,}.00",
            minimum_nights=listing_rng.choice([1, 3, 30]),
            availability_365=rng.randrange(366),
            number_of_reviews=rng.randrange(50),
            reviews_per_month=rng.randrange(16) / 4,
            estimated_occupancy_l365d=rng.randrange(256),
            estimated_revenue_l365d=rng.choice(
                [0, 500, 500, 750, 1000, 1200, 1500, 90_000]
            ),
            license=listing_rng.choice(
                [None, "Exempt", "pending", f"P-{index // 4}", f" p-{index}"]
            ),
        )
        if rng.random() < 0.3 and city != "nowhere":
            row[rng.choice(LISTING_FILE_COLUMNS)] = rng.choice(DIRTY_NUMERIC_VALUES)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2026, 3, 28, 23, 30) + timedelta(minutes=2.5 * rng.randrange(40))


def _make_listing_file(
    rng: random.Random, file_id: int, city: str, snapshot_date: date
) -> dict:
    header = rng.sample([*LISTING_FILE_COLUMNS, "instant_bookable"], k=19)
    lines = [
        [row.get(name, "t") for name in header]
        for row in _records(rng, city, snapshot_date)[:12]
    ]
    lines += [lines[0][:5], [], lines[1] + ["surplus"] * 3]
    content = {3: [], 4: [header]}.get(file_id, [header, *lines])
    text = builders.csv_text(content, rng.choice(["\n", "\r\n"]), rng.random() < 0.3)
    return dict(
        zip(
            INPUT_SCHEMAS["listing_files"],
            (file_id, city, snapshot_date, _random_timestamp(rng), text),
        )
    )


def _make_geoid(column: int, row: int) -> str:
    return f"01001{column:03}{row:03}"


def _make_shapes(shape_set: str, x_offset: float) -> list[dict]:
    def make_cell(column: float, row: float, size: float = 1) -> builders.Ring:
        return make_square(
            column * TRACT_SIDE_DEGREES + x_offset,
            row * TRACT_SIDE_DEGREES,
            size * TRACT_SIDE_DEGREES,
        )

    grid = {
        _make_geoid(*coords): polygon_wkt(make_cell(*coords))
        for coords in product(range(5), repeat=2)
    }
    grid[_make_geoid(2, 2)] = polygon_wkt(make_cell(2, 2), make_cell(2.25, 2.25, 0.5))
    grid[_make_geoid(0, 0)] = multipolygon_wkt(
        [make_cell(0, 0)], [make_cell(2.25, 2.25, 0.5)]
    )
    edge_cases = [
        (_make_geoid(1, 1), grid[_make_geoid(1, 1)]),
        (_make_geoid(7, 0), polygon_wkt(make_cell(2.75, 0.75, 1.5))),
        (_make_geoid(8, 0), "POLYGON EMPTY"),
        (_make_geoid(9, 0), None),
    ]
    land_areas = [40_000, 0, 20_000, None, 90_000, 10_000, 30_000]
    return [
        {
            "geoid": geoid,
            "shape_set": shape_set,
            "aland": land_areas[i % 7],
            "geometry_wkt": wkt,
        }
        for i, (geoid, wkt) in enumerate([*grid.items(), *edge_cases])
    ]


def _make_income_lines(rng: random.Random, income_file: str) -> list[dict]:
    lines = [
        ("Geography", "Estimate"),
        ("0500000US01001", "1"),
        (None, "2"),
        ("1400000US1", "3"),
    ]
    for column, row in [*product(range(5), repeat=2), (0, 3), (1, 1)]:
        estimates = ["250,000+", "2,500-", "48000", "48000", str(rng.randrange(99_999))]
        income = rng.choice(estimates if column < 2 else ["-", "-666666666", None])
        lines.append((f"1400000US{_make_geoid(column, row)}", income))
    return [
        {"geo_id": geo_id, "income_file": income_file, "b19013_001e": income}
        for geo_id, income in lines
    ]


def _make_shapefiles() -> list[dict]:
    shp = builders.make_shp_bytes(
        [
            [make_square(0, 0, 4), make_square(1, 1, 1)[::-1]],
            [],
            [make_square(-3, 5, 1)],
        ]
    )
    dbf = builders.make_dbf_bytes(
        [(_make_geoid(0, 0), 12), (_make_geoid(0, 0), ""), ("", 0)]
    )
    return [
        {
            "shapefile_id": shapefile_id,
            "shape_set": "next",
            "shp": shp_bytes,
            "dbf": dbf,
        }
        for shapefile_id, shp_bytes in enumerate([shp, shp[:-8], b""])
    ]

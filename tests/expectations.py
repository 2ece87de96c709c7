"""Checks for queries without a SQL definition, using brute-force results or invariants."""

import csv
import io
import math
import struct
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from lodgelens.models.segments import FEATURES
from lodgelens.plans.marts import MARTS
from lodgelens.schemas import FACT_SCHEMAS, LISTING_FILE_COLUMNS, RAW_LISTINGS_SCHEMA
from tests.builders import make_arrow_table
from tests.comparison import (
    Result,
    assert_same_result,
    assert_same_rows,
    run_sql_definition,
)

csv.field_size_limit(2**24)

EXPECTATIONS: dict[str, Callable[[Result, Path], None]] = {}


def expectation(check):
    EXPECTATIONS[check.__name__] = check
    return check


def table(data: Path, name: str) -> list[dict]:
    return pq.read_table(data / f"{name}.parquet").to_pylist()


def group_rows(
    rows: Iterable[Row], key: Callable[[Row], object]
) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_file_records(file: dict) -> list[dict]:
    """Parse a listing file into records using the standard library CSV reader."""
    header, *lines = [
        *filter(None, csv.reader(io.StringIO(file["csv_text"], newline="")))
    ] or [[]]
    metadata = {name: file[name] for name in ("file_id", "city", "snapshot_date")}
    rows = [dict(zip(header, line)) for line in lines]
    return [
        metadata | {name: row.get(name) or None for name in LISTING_FILE_COLUMNS}
        for row in rows
    ]


def _read_all_file_records(data: Path) -> list[dict]:
    return [
        row for file in table(data, "listing_files") for row in parse_file_records(file)
    ]


def _filter_by_manifest(data: Path, rows: list[dict]) -> list[dict]:
    manifest = {
        tuple(snapshot.values()) for snapshot in table(data, "snapshot_manifest")
    }
    return [row for row in rows if (row["city"], row["snapshot_date"]) in manifest]


def _assert_rank_within_tolerance(
    values: list[float], estimate: float, quantile: float
) -> None:
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.01 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


@expectation
def bronze_csv_read(result, data):
    assert_same_rows(
        result.rows, [row.values() for row in _read_all_file_records(data)]
    )


@expectation
def silver_from_files(result, data):
    raw = make_arrow_table(
        _filter_by_manifest(data, _read_all_file_records(data)), RAW_LISTINGS_SCHEMA
    )
    assert_same_result(
        result, run_sql_definition("silver_listings_enriched", data, listings_raw=raw)
    )


@expectation
def full_refresh_run(result, data):
    records = table(data, "listings_raw") + _read_all_file_records(data)
    raw = make_arrow_table(_filter_by_manifest(data, records), RAW_LISTINGS_SCHEMA)
    layers = {
        "silver": ["silver_listings_enriched"],
        "gold": FACT_SCHEMAS,
        "mart": MARTS,
    }
    built = [
        (layer, name, len(run_sql_definition(name, data, listings_raw=raw).rows))
        for layer, names in layers.items()
        for name in names
    ]
    published = [
        ("warehouse", name.upper(), count)
        for _, name, count in built
        if name in FACT_SCHEMAS
    ]
    assert_same_rows(result.rows, built + published)


@expectation
def stream_file_ingest(result, data):
    files = table(data, "listing_files")
    manifest_ids = {file["file_id"] for file in _filter_by_manifest(data, files)}
    expected = []
    for file in files:
        records = parse_file_records(file) if file["file_id"] in manifest_ids else []
        status = (
            "loaded"
            if records
            else "empty" if file["file_id"] in manifest_ids else "unlisted"
        )
        listing_ids = {row["id"] for row in records} - {None}
        metadata = file["file_id"], file["city"], file["snapshot_date"]
        expected.append((*metadata, status, len(records), len(listing_ids)))
    assert_same_rows(result.rows, expected)


@expectation
def tract_shapefile_read(result, data):
    """Check that record, ring and point counts account for every byte of each complete .shp."""
    decoded = group_rows(result.rows, lambda row: row.shapefile_id)
    for shapefile in table(data, "tract_shapefiles"):
        shp, dbf, rows = (
            shapefile["shp"],
            shapefile["dbf"],
            decoded[shapefile["shapefile_id"]],
        )
        if len(shp) < max(100, 2 * int.from_bytes(shp[24:28], "big")):
            assert not rows
            continue
        (record_count,) = struct.unpack_from("<I", dbf, 4)
        assert sorted(row.record_number for row in rows) == list(
            range(1, record_count + 1)
        )
        polygons = [row for row in rows if row.ring_count]
        payload_size = sum(
            40 + 4 * row.ring_count + 16 * row.point_count for row in polygons
        )
        assert 100 + 12 * record_count + payload_size == len(shp)
        assert all(row.tract_geoid.encode() in dbf for row in rows if row.tract_geoid)


@expectation
def tract_income_fill(result, data):
    active_sets = {city["shape_set"] for city in table(data, "city_sources")}
    shapes = table(data, "tract_shapes")
    tracts = {
        (row["shape_set"], row["geoid"])
        for row in shapes
        if row["shape_set"] in active_sets
    }
    incomes = defaultdict(set)
    neighbours = defaultdict(set)
    for _, geoid, income in run_sql_definition("tract_income_clean", data).rows:
        incomes[geoid] |= {income} - {None}
    for shape_set, geoid_a, geoid_b, *_ in run_sql_definition(
        "tract_adjacency", data
    ).rows:
        neighbours[shape_set, geoid_a].add((shape_set, geoid_b))
        neighbours[shape_set, geoid_b].add((shape_set, geoid_a))

    filled = {
        tract: (fmean(incomes[tract[1]]), 0) for tract in tracts if incomes[tract[1]]
    }
    for step in range(1, len(tracts)):
        filled |= {
            tract: (
                fmean(filled[neighbour][0] for neighbour in filled_neighbours),
                step,
            )
            for tract in tracts - filled.keys()
            if (filled_neighbours := neighbours[tract] & filled.keys())
        }
    assert_same_rows(
        result.rows, [tract + filled.get(tract, (None, None)) for tract in tracts]
    )


@expectation
def occupancy_drivers(result, data):
    columns = (
        "estimated_occupancy_l365d",
        "median_income",
        "accommodates",
        "room_type",
    )
    silver = run_sql_definition("silver_listings_enriched", data).rows
    complete_rows = [
        row for row in silver if all(row[name] is not None for name in columns)
    ]
    by_city = group_rows(complete_rows, lambda row: row.city)
    assert_same_rows(
        [fit[:2] for fit in result.rows], [(c, len(r)) for c, r in by_city.items()]
    )
    for fit in result.rows:
        y, income, guests, room = (
            np.array([row[n] for row in by_city[fit.city]]) for n in columns
        )
        x = np.column_stack(
            [np.ones(len(y)), income / 1e4, guests, room == "Entire home/apt"]
        )
        weights, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        expected = (
            [*weights, 1 - np.var(y - x @ weights) / np.var(y)]
            if rank == 4
            else [None] * 5
        )
        assert list(fit[2:]) == pytest.approx(expected, rel=1e-8)


@expectation
def approx_market_counts(result, data):
    listings = run_sql_definition("listings_clean", data).rows
    groups = {
        **group_rows(listings, lambda row: ("snapshot", row.city, row.snapshot_date)),
        **group_rows(listings, lambda row: ("city", row.city, None)),
        **group_rows(listings, lambda row: ("all", None, None)),
    }
    assert_same_rows(
        [row[:4] for row in result.rows], [(*k, len(r)) for k, r in groups.items()]
    )
    for row in result.rows:
        for estimate, column in zip(row[4:], ("listing_id", "host_id")):
            exact_count = len({listing[column] for listing in groups[row[:3]]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


@expectation
def approx_revenue_quantiles(result, data):
    revenues = defaultdict(list)
    for row in run_sql_definition("listings_clean", data).rows:
        if row.estimated_revenue_l365d is not None:
            key = (
                row.city,
                row.snapshot_date.year,
                row.snapshot_date.month,
                row.room_type,
            )
            revenues[key].append(row.estimated_revenue_l365d)
    assert_same_rows(
        [row[:5] for row in result.rows], [(*k, len(v)) for k, v in revenues.items()]
    )
    for row in result.rows:
        assert list(row[5:]) == sorted(row[5:])
        for estimate, quantile in zip(row[5:], (0.25, 0.5, 0.75, 0.95)):
            _assert_rank_within_tolerance(revenues[row[:4]], estimate, quantile)


@expectation
def approx_income_tiers(result, data):
    silver = run_sql_definition("silver_listings_enriched", data).rows
    by_city = group_rows(
        (row for row in silver if row.median_income is not None), lambda row: row.city
    )
    assert_same_rows(
        [row[:2] for row in result.rows], [(c, len(r)) for c, r in by_city.items()]
    )
    for row in result.rows:
        incomes = [listing.median_income for listing in by_city[row.city]]
        _assert_rank_within_tolerance(incomes, row.low_cut, 1 / 3)
        _assert_rank_within_tolerance(incomes, row.high_cut, 2 / 3)
        tiers = Counter(
            (income > row.low_cut) + (income > row.high_cut) for income in incomes
        )
        assert (row.low_rows, row.mid_rows, row.high_rows) == (
            tiers[0],
            tiers[1],
            tiers[2],
        )


@expectation
def approx_dominant_hosts(result, data):
    listings = [
        row
        for row in run_sql_definition("listings_clean", data).rows
        if row.host_id is not None
    ]
    city_counts = Counter(row.city for row in listings)
    host_counts = Counter((row.city, row.host_id) for row in listings)
    dominant = {
        key for key, count in host_counts.items() if count >= 0.01 * city_counts[key[0]]
    }
    assert dominant <= {row[:2] for row in result.rows}
    for row in result.rows:
        assert row.city_rows == city_counts[row.city]
        assert (
            host_counts[row[:2]]
            >= 0.005 * row.city_rows
            >= abs(row.approx_rows - host_counts[row[:2]])
        )


@expectation
def revenue_model(result, data):
    expected = []
    for row in run_sql_definition("current_listings", data).rows:
        revenue = row.estimated_revenue_l365d
        split = (
            "unlabelled"
            if revenue is None
            else "train" if row.listing_id % 7 else "test"
        )
        expected.append((row.city, row.listing_id, split, revenue))
    assert_same_rows([row[:4] for row in result.rows], expected)
    assert all(0 <= row.predicted_revenue < math.inf for row in result.rows)

    splits = group_rows(result.rows, lambda row: row.data_split)
    if len(splits["test"]) >= 200:
        baseline = median(row.actual_revenue for row in splits["train"])
        mae = fmean(
            abs(row.actual_revenue - row.predicted_revenue) for row in splits["test"]
        )
        assert mae <= 0.8 * fmean(
            abs(row.actual_revenue - baseline) for row in splits["test"]
        )


@expectation
def delisting_model(result, data):
    observed_keys = {
        row[:3] for row in run_sql_definition("listing_snapshots_dedup", data).rows
    }
    snapshots = sorted({key[:2] for key in observed_keys})
    expected = []
    for city, snapshot_date, listing_id in observed_keys:
        later_dates = [d for c, d in snapshots if c == city and d > snapshot_date]
        departed = (
            (city, later_dates[0], listing_id) not in observed_keys
            if later_dates
            else None
        )
        split = ("unlabelled", "test", "train")[min(len(later_dates), 2)]
        expected.append((city, snapshot_date, listing_id, split, departed))
    assert_same_rows([row[:5] for row in result.rows], expected)
    assert all(0 <= row.departure_risk <= 1 for row in result.rows)

    test_rows = [row for row in result.rows if row.data_split == "test"]
    if len(test_rows) >= 1000:
        positive_scores = [row.departure_risk for row in test_rows if row.departed]
        negative_scores = [row.departure_risk for row in test_rows if not row.departed]
        assert (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2 >= 0.57


@expectation
def neighborhood_segments(result, data):
    latest_rows = run_sql_definition("latest_neighborhood_months", data).rows
    features = {row[:2]: [row[name] for name in FEATURES] for row in latest_rows}
    complete_keys = [
        key for key, values in features.items() if None not in (*key, *values)
    ]
    assert_same_rows([row[:2] for row in result.rows], complete_keys)
    if not complete_keys:
        return
    points = np.array([features[row[:2]] for row in result.rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in result.rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert [row.distance for row in result.rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.65 * np.sum(points**2)


@expectation
def supply_forecast(result, data):
    facts = run_sql_definition("fact_neighborhood_month", data).rows
    by_city = group_rows(facts, lambda row: row.city)
    latest = {city: max(row[2:4] for row in rows) for city, rows in by_city.items()}
    expected = [
        (*row[:2], row.listing_count * 1.0)
        for row in facts
        if row[2:4] == latest[row[0]]
    ]
    assert_same_rows(
        [(*row[:2], row.last_listing_count) for row in result.rows], expected
    )
    for row in result.rows:
        assert (row.forecast_year, row.forecast_month) > latest[row.city]
        assert (
            0
            <= row.listing_count_low
            <= row.forecast_listing_count
            <= row.listing_count_high
        )
        if row.last_occupancy is None:
            assert row.forecast_occupancy is None
        else:
            assert (
                0 <= row.occupancy_low <= row.forecast_occupancy <= row.occupancy_high
            )


@expectation
def relisted_listing_match(result, data):
    observations = run_sql_definition("listing_snapshots_dedup", data).rows
    histories = group_rows(observations, lambda row: (row.city, row.listing_id))
    for row in result.rows:
        last_seen = max(
            obs.snapshot_date for obs in histories[row.city, row.previous_listing_id]
        )
        first_seen = min(
            obs.snapshot_date for obs in histories[row.city, row.listing_id]
        )
        assert last_seen == row.previous_last_seen < row.first_seen == first_seen
    for id_column in ("listing_id", "previous_listing_id"):
        assert len({(row.city, row[id_column]) for row in result.rows}) == len(
            result.rows
        )


@expectation
def home_churn(result, data):
    churn_by_key = {
        row[:3]: row for row in run_sql_definition("listing_churn", data).rows
    }
    assert_same_rows(
        [row[:4] for row in result.rows], [row[:4] for row in churn_by_key.values()]
    )
    for row in result.rows:
        assert row.listing_count == row.kept + row.new_listings + row.returned
        assert row.new_listings <= churn_by_key[row[:3]].new_listings
        assert row.departed <= churn_by_key[row[:3]].departed

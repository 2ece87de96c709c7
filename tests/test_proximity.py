"""Compare proximity searches to a brute-force distance matrix, with and without cell splitting."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Row

from lodgelens.operators.proximity import MAX_LEAF_LOCATIONS
from lodgelens.plans.hotspots import find_hotspots
from lodgelens.plans.neighbours import find_comparables, count_competitors
from lodgelens.schemas import create_small_df
from tests.comparison import assert_same_rows

LISTING_SCHEMA = {
    "city": "string",
    "listing_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "host_id": "bigint",
    "estimated_occupancy_l365d": "double",
    "estimated_revenue_l365d": "double",
}

with_and_without_splitting = pytest.mark.parametrize(
    "leaf_spots", [MAX_LEAF_LOCATIONS, 40]
)


@pytest.fixture(scope="module")
def listings() -> list[Row]:
    """Generate sparse, dense and colocated listings, plus some near a pole, the antimeridian and (0, 0)."""
    rng = random.Random(3)

    def sample_coordinates(indices, latitude, longitude, stddev):
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev)) for _ in indices
        ]

    positions = [
        *sample_coordinates(range(250), 40, -74, 0.005),
        *sample_coordinates(range(150), 40.001, -74, 0.0006),
        *[(40.004, -74.004)] * 100,
        *[(90 - abs(rng.gauss(0, 0.002)), rng.uniform(-180, 180)) for _ in range(40)],
        *[
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_coordinates(range(40), -17, 180, 0.001)
        ],
        *sample_coordinates(range(40), 0, 0, 0.001),
    ]
    rng.shuffle(positions)
    return [
        Row(*LISTING_SCHEMA)(
            rng.choice(["a", "a", "a", "b"]),
            listing_id,
            *position,
            rng.choice(["room", "room", "home", None]),
            rng.choice([1, 1, 2, listing_id, None]),
            rng.choice([None, float(listing_id % 200)]),
            rng.choice([None, 0.0, 10.0 * listing_id]),
        )
        for listing_id, position in enumerate(positions)
    ]


@pytest.fixture(scope="module")
def metres(listings) -> np.ndarray:
    """Return pairwise distances in metres, indexed by listing ID. Cross-city distances are infinite."""
    lat, lon = np.radians([(row.latitude, row.longitude) for row in listings]).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    distances = (
        2
        * 6_371_000
        * np.arcsin(np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) / 2)
    )
    cities = np.array([row.city for row in listings])
    return np.where(cities[:, None] == cities, distances, np.inf)


@with_and_without_splitting
def test_competitors_match_brute_force(spark, listings, metres, leaf_spots):
    expected = []
    for listing, distances in zip(listings, metres):
        neighbours = [
            listings[i]
            for i in np.flatnonzero(distances <= 500)
            if i != listing.listing_id
        ]
        match_counts = [
            sum(
                listing[column] is not None and other[column] == listing[column]
                for other in neighbours
            )
            for column in ("room_type", "host_id")
        ]
        occupancies = [
            other[6]
            for other in neighbours
            if other.estimated_occupancy_l365d is not None
        ]
        expected.append(
            (
                *listing[:2],
                len(neighbours),
                *match_counts,
                fmean(occupancies) if occupancies else None,
            )
        )
    actual_df = count_competitors(
        create_small_df(spark, listings, LISTING_SCHEMA), leaf_spots=leaf_spots
    )
    assert_same_rows(actual_df, expected)


@with_and_without_splitting
def test_comparables_match_brute_force(spark, listings, metres, leaf_spots):
    expected = []
    for listing, distances in zip(listings, metres):
        candidates = sorted(
            (round(100 * distance), other.listing_id, other.estimated_revenue_l365d)
            for other, distance in zip(listings, distances)
            if distance <= 1000
            and other is not listing
            and other.estimated_revenue_l365d is not None
            if listing.room_type is not None and other.room_type == listing.room_type
        )
        for rank, (distance_cm, other_id, revenue) in enumerate(
            candidates[:5], start=1
        ):
            expected.append((*listing[:2], rank, other_id, distance_cm, revenue))
    actual_df = find_comparables(
        create_small_df(spark, listings, LISTING_SCHEMA), leaf_spots=leaf_spots
    )
    assert_same_rows(actual_df, expected)


@with_and_without_splitting
def test_hotspots_match_brute_force_dbscan(spark, listings, metres, leaf_spots):
    adjacency = metres <= 150
    noise_label = len(listings)
    core_mask = adjacency.sum(axis=1) >= 8
    labels = np.arange(noise_label)
    for _ in listings:
        labels = np.where(adjacency & core_mask, labels, noise_label).min(axis=1)
    cluster_sizes = Counter(labels.tolist())
    expected = [
        (
            (*row[:2], "noise", None, None)
            if label == noise_label
            else (
                *row[:2],
                "core" if is_core else "border",
                label,
                cluster_sizes[label],
            )
        )
        for row, label, is_core in zip(listings, labels.tolist(), core_mask)
    ]
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    actual_df = find_hotspots(
        create_small_df(spark, listings, LISTING_SCHEMA), leaf_spots=leaf_spots
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(("gap", "hotspots"), [(149.99, 1), (150.01, 2)])
def test_single_pair_within_radius_merges_two_clusters(spark, gap, hotspots):
    offsets = [-i / 20 for i in range(300)] + [gap + i / 20 for i in range(300)]
    rows = [
        ("a", i, np.degrees(offset / 6_371_000), 9.0)
        for i, offset in enumerate(offsets)
    ]
    actual_df = find_hotspots(
        create_small_df(spark, rows, dict(list(LISTING_SCHEMA.items())[:4])),
        leaf_spots=299,
    )
    assert len({row.hotspot_id for row in actual_df.collect()}) == hotspots

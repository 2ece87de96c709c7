"""Generate candidate pairs of new and delisted listings by blocking.

Two listings are compared if they are nearby and share a blocking key (the ``clue`` column): title,
description, permit, host and layout, or a MinHash band of the text, which tolerates edits.
Oversized blocks, such as those for a large apartment building, are re-blocked on word bigrams. This
bounds the comparisons per listing and key. The trade-off is that a home is missed if all of its
shared keys and bigrams fall in oversized blocks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import sphere
from lodgelens.operators.joins import join_null_safe
from lodgelens.storage.scratch import ScratchSpace

# A block with more delisted listings than this is oversized.
MAX_BLOCK_SIZE = 16

# Texts with a bigram Jaccard similarity of 0.5 collide in at least one band with 99% probability.
_BANDS, _BAND_HASHES = 16, 2
_EXACT_BLOCKING_KEYS = (
    ("title",),
    ("description",),
    ("permit",),
    ("host_id", "room_type", "accommodates"),
)
_OBSERVATION_COLUMNS = (
    "city",
    "listing_id",
    "arrives",
    "snapshot_date",
    "latitude",
    "longitude",
)


def generate_candidate_pairs(
    events: DataFrame, max_distance: float, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(city, new_id, old_id)`` for same-block listings within ``max_distance`` metres."""
    keyed_df = events.selectExpr(
        "*", "array_union(title_pairs, description_pairs) AS wording"
    )
    keyed_df = keyed_df.selectExpr(
        *_OBSERVATION_COLUMNS, "wording", f"{_blocking_keys()} AS clues"
    )
    keyed_df = scratch.write(keyed_df).selectExpr(
        "*", f"explode({_cubes(max_distance)}) AS cube"
    )
    primary_blocks = scratch.write(_with_departures(keyed_df, "clues"))
    oversized = primary_blocks.filter(f"departures > {MAX_BLOCK_SIZE}")
    oversized = keyed_df.join(
        oversized, ["listing_id", "city", "arrives", "cube"], "left_semi"
    )
    bigram_blocks = scratch.write(_with_departures(oversized, "wording"))

    small_blocks = primary_blocks.unionByName(bigram_blocks).filter(
        f"departures <= {MAX_BLOCK_SIZE}"
    )
    new_df = small_blocks.filter("arrives").alias("new")
    old_df = small_blocks.filter("NOT arrives").alias("old")
    distance = sphere.haversine_distance(
        "old.latitude", "old.longitude", "new.latitude", "new.longitude"
    )
    return (
        new_df.join(old_df, ["block", "city"])
        .filter(
            f"old.snapshot_date < new.snapshot_date AND {distance} <= {max_distance}"
        )
        .selectExpr("city", "new.listing_id AS new_id", "old.listing_id AS old_id")
        .distinct()
    )


def _cubes(max_distance: float) -> str:
    """Return SQL for a listing's 3D grid cell ids.

    A new listing gets its own cell. A delisted one gets every cell within ``max_distance`` along
    each axis.
    """
    radius = f"if(arrives, 0, {max_distance})"
    cell_size = 4 * max_distance
    x, y, z = (
        f"sequence(floor(({coord} - {radius}) / {cell_size}), floor(({coord} + {radius}) / {cell_size}))"
        for coord in sphere.to_cartesian("latitude", "longitude").values()
    )
    z_cells = f"transform({z}, z -> xxhash64(city, x, y, z))"
    return f"flatten(transform({x}, x -> flatten(transform({y}, y -> {z_cells}))))"


def _blocking_keys() -> str:
    def hash_exact_key(columns: tuple[str, ...]) -> str:
        all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"if({all_non_null}, xxhash64({', '.join(columns)}), NULL)"

    def hash_band(band_index: int) -> str:
        min_hashes = ", ".join(
            f"array_min(transform(wording, pair -> xxhash64({band_index}, {hash_index}, pair)))"
            for hash_index in range(_BAND_HASHES)
        )
        return f"if(size(wording) > 0, xxhash64({min_hashes}), NULL)"

    keys = [*map(hash_exact_key, _EXACT_BLOCKING_KEYS), *map(hash_band, range(_BANDS))]
    return f"array_distinct(array_compact(array({', '.join(keys)})))"


def _with_departures(keyed_df: DataFrame, keys_column: str) -> DataFrame:
    """Return one row per listing and ``block``, with the block's ``departures`` count.

    A block combines a grid cell and a blocking key. Only blocks with both arrivals and departures
    are kept.
    """
    exploded = keyed_df.selectExpr("*", f"explode({keys_column}) AS clue")
    exploded = exploded.selectExpr(
        *_OBSERVATION_COLUMNS, "cube", "xxhash64(cube, clue) AS block"
    )
    block_stats = exploded.groupBy("block").agg(
        F.count_if(~F.col("arrives")).alias("departures"),
        F.bool_or("arrives").alias("is_sought"),
    )
    return join_null_safe(
        exploded, block_stats.filter("is_sought AND departures > 0"), ["block"]
    )

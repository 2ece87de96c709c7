"""Record linkage for homes that were delisted and then relisted under a new listing id.

Candidate pairs that share a blocking key (see ``relisting_pairs``) are scored on all comparison
features and then greedily matched one-to-one, best pairs first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import sphere
from lodgelens.functions.parsing import (
    normalize_text,
    parse_permit_number,
    tokenize_words,
)
from lodgelens.models.relisting_pairs import generate_candidate_pairs
from lodgelens.operators.components import connected_components, with_component
from lodgelens.operators.joins import (
    top_n_per_group,
    join_null_safe,
    union_by_name,
    with_group_aggregates,
)
from lodgelens.operators.sizing import broadcast_if_small
from lodgelens.schemas import SNAPSHOT_KEY
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet

# Published coordinates are obfuscated, so a relisted home can appear this far from its old position.
MAX_DISTANCE_METRES = 200
MIN_SCORE = 0.45

# Feature weights for the match score. An identical title or description needs one more signal to
# reach MIN_SCORE. Host, permit and layout together fall short, since flats in the same building
# share all three.
WEIGHTS = {
    "title_similarity": 0.35,
    "description_similarity": 0.35,
    "same_host": 0.1,
    "same_permit": 0.1,
    "same_layout": 0.1,
}

_ATTRIBUTE_COLUMNS = ("host_id", "latitude", "longitude", "room_type", "accommodates")
_TEXT_COLUMNS = ("license", "listing_name", "description")

# Minimum mean of title and description similarity for the texts to count as near-duplicates.
TEXT_MATCH_THRESHOLD = 0.7


def match_relistings(clean_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Match new listings to delisted ones in the same city, returning each match with its features.

    Each listing has at most one predecessor and one successor. ``home_id`` is the first id in the
    chain.
    """
    with ScratchSpace(clean_df.sparkSession) as scratch:
        events = scratch.write(_arrivals_and_departures(clean_df))
        features = scratch.write(
            _compute_pair_features(
                generate_candidate_pairs(events, MAX_DISTANCE_METRES, scratch), events
            )
        )
        score = sum(
            weight * F.col(name).cast("double") for name, weight in WEIGHTS.items()
        )
        pairs = features.withColumn("score", F.round(score, 6)).filter(
            F.col("score") >= min_score
        )
        matches = _match_one_to_one(pairs, scratch)
        homes = with_component(matches, "a", connected_components(matches))
        homes = homes.selectExpr(
            "* EXCEPT (a, b, component)", "component.listing_id AS home_id"
        )
        return materialize_to_parquet(homes)


def remap_to_home_ids(observations: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each relisted ``listing_id`` with the home's original listing id."""
    id_mapping = matches.select("city", "listing_id", "home_id")
    return observations.join(id_mapping, ["listing_id", "city"], "left").selectExpr(
        "coalesce(home_id, listing_id) AS listing_id", "* EXCEPT (listing_id, home_id)"
    )


def _arrivals_and_departures(clean_df: DataFrame) -> DataFrame:
    """Return each listing's first record as an arrival and its last record as a departure.

    Arrivals in a city's first snapshot and departures in its latest snapshot are excluded.
    """
    listings = clean_df.filter("listing_id IS NOT NULL")
    date_ranges = listings.groupBy("city").agg(
        F.min("snapshot_date").alias("opening"), F.max("snapshot_date").alias("closing")
    )
    record = F.struct(
        "snapshot_date", "last_scraped", *_ATTRIBUTE_COLUMNS, *_TEXT_COLUMNS
    )
    first_last_records = listings.groupBy("listing_id", "city").agg(
        F.min(record).alias("earliest"), F.max(record).alias("latest")
    )
    return (
        first_last_records.join(broadcast_if_small(date_ranges), "city")
        .selectExpr("*", "stack(2, true, earliest, false, latest) AS (arrives, record)")
        .select("*", "record.*")
        .filter("snapshot_date != if(arrives, opening, closing)")
        .selectExpr(
            "listing_id",
            *SNAPSHOT_KEY,
            "earliest.snapshot_date AS first_seen",
            "arrives",
            *_ATTRIBUTE_COLUMNS,
            f"{parse_permit_number('license')} AS permit",
            f"{normalize_text('listing_name')} AS title",
            f"{normalize_text('description')} AS description",
            f"{_bigram_hashes('listing_name')} AS title_pairs",
            f"{_bigram_hashes('description')} AS description_pairs",
        )
    )


def _match_one_to_one(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Accept mutual best matches, then repeat on the remaining pairs.

    A new listing with tied mutual best matches is ambiguous and stays unmatched.
    """
    # Successive relistings of a home all look alike, so rank by time gap before score.
    priority = f"""struct(title_similarity + description_similarity >= {2 * TEXT_MATCH_THRESHOLD},
        datediff(previous_last_seen, first_seen), score) AS merit"""
    remaining = pairs.selectExpr("*", priority)
    accepted = [pairs.limit(0)]
    while not remaining.isEmpty():
        candidates = with_group_aggregates(
            remaining, ["a"], F.max("merit").alias("best_for_a")
        )
        best_per_predecessor = remaining.groupBy("b").agg(
            F.max("merit").alias("best_for_b")
        )
        candidates = join_null_safe(candidates, best_per_predecessor, ["b"])
        mutual_best = scratch.write(
            candidates.filter("merit = best_for_a AND merit = best_for_b")
        )
        with_counts = with_group_aggregates(
            mutual_best, ["a"], F.count("*").alias("choices")
        )
        matched = scratch.write(
            top_n_per_group(with_counts.filter("choices = 1"), ["b"], ["listing_id"])
        )
        accepted.append(matched.select(*pairs.columns))
        resolved = (
            with_counts.filter("choices > 1").select("a").union(matched.select("a"))
        )
        remaining = scratch.write(
            remaining.join(resolved, "a", "left_anti").join(matched, "b", "left_anti")
        )
    return union_by_name(accepted)


def _compute_pair_features(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each pair's features and its nodes ``a`` and ``b``, which sort by ``first_seen``."""
    old_df, new_df = (
        events.filter(condition).selectExpr(
            f"listing_id AS {side}_id", "city", f"struct(*) AS {side}"
        )
        for side, condition in (("old", "NOT arrives"), ("new", "arrives"))
    )
    columns = {
        "city": "city",
        "listing_id": "new_id",
        "previous_listing_id": "old_id",
        "first_seen": "new.snapshot_date",
        "previous_last_seen": "old.snapshot_date",
        "distance_m": sphere.haversine_distance(
            "old.latitude", "old.longitude", "new.latitude", "new.longitude"
        ),
        "title_similarity": _dice_similarity("title_pairs"),
        "description_similarity": _dice_similarity("description_pairs"),
        "same_host": "(old.host_id = new.host_id) IS TRUE",
        "same_permit": "(old.permit = new.permit) IS TRUE",
        "same_layout": """(old.room_type = new.room_type
            AND old.accommodates = new.accommodates) IS TRUE""",
        "a": "struct(new.first_seen, new.listing_id, city)",
        "b": "struct(old.first_seen, old.listing_id, city)",
    }
    joined = pairs.join(old_df, ["old_id", "city"]).join(new_df, ["new_id", "city"])
    return joined.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))


def _bigram_hashes(column: str) -> str:
    """Return SQL for the distinct word bigram hashes, plus a hash of the last word on its own."""
    bigrams = "array_distinct(transform(w, (word, i) -> xxhash64(word, get(w, i + 1))))"
    return f"coalesce(transform(array({tokenize_words(column)}), w -> {bigrams})[0], array())"


def _dice_similarity(column: str) -> str:
    """Return SQL for the Dice coefficient of the old and new bigram sets, 0 if either is empty."""
    overlap = f"size(array_intersect(old.{column}, new.{column}))"
    return f"coalesce(try_divide(2 * {overlap}, size(old.{column}) + size(new.{column})), 0)"

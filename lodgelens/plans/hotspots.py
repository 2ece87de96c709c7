"""Detect dense listing clusters with exact grid-based DBSCAN (Gan and Tao, 2015).

Space is partitioned into cubes with a diagonal shorter than the radius, so all listings in a cube
are neighbours. Denser areas need fewer distance calculations: if a cube has enough listings, they
are all core points without a radius search. The core listings of each cube form a single graph
node, and the graph's connected components are the hotspots.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.components import connected_components, with_component
from lodgelens.operators.joins import (
    top_n_per_group,
    join_null_safe,
    with_group_aggregates,
)
from lodgelens.operators.proximity import (
    MAX_LEAF_LOCATIONS,
    LOCATION_KEY,
    LocationTree,
    cube_key,
    aggregate_by_location,
)
from lodgelens.storage.scratch import checkpointed

SAMPLES_PER_NODE = 8

_CUBE_KEY = ("cube", "scope")
_NODE_KEY = ("node", "scope")


def find_hotspots(
    current_listings: DataFrame,
    radius: float = 150,
    min_listings: int = 8,
    leaf_spots: int = MAX_LEAF_LOCATIONS,
) -> DataFrame:
    """Return each listing's DBSCAN role and the id and size of its hotspot.

    A listing is 'core' if at least ``min_listings`` listings, including itself, are within
    ``radius`` metres, 'border' if a core listing is within that radius, and 'noise' otherwise.
    """
    listings = checkpointed(
        current_listings.selectExpr(
            "city AS scope", "latitude", "longitude", "listing_id"
        )
    )
    locations = aggregate_by_location(
        listings,
        F.count("*").alias("listings"),
        F.min("listing_id").alias("first_id"),
        F.expr(cube_key(0.999 * radius / math.sqrt(3))).alias("cube"),
    )
    tree = LocationTree.build(locations, radius, leaf_spots, listings=F.sum("listings"))
    locations = _with_node_id(_with_core_flag(locations, tree, min_listings))
    if tree.is_crowded:
        locations = _premerge_nodes(locations, radius, leaf_spots)
    labels = _label_nodes(locations, radius, leaf_spots)
    members = with_group_aggregates(
        checkpointed(join_null_safe(locations, labels, _NODE_KEY)),
        ["hotspot_id", "scope"],
        F.sum("listings").alias("hotspot_size"),
    )
    return listings.join(members, list(LOCATION_KEY), "left").selectExpr(
        "scope AS city",
        "listing_id",
        "CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END AS role",
        "hotspot_id",
        "hotspot_size",
    )


def _with_core_flag(
    locations: DataFrame, tree: LocationTree, min_listings: int
) -> DataFrame:
    """Add ``is_core``, running a radius search only for locations in cubes below ``min_listings``."""
    is_dense_cube = (F.sum("listings") >= min_listings).alias("is_core")
    flagged_by_cube = with_group_aggregates(locations, _CUBE_KEY, is_dense_cube)
    flagged_by_search = (
        tree.within(flagged_by_cube.filter("NOT is_core"), keep=locations.columns)
        .groupBy(*locations.columns)
        .agg((F.sum("found.listings") >= min_listings).alias("is_core"))
    )
    return checkpointed(
        flagged_by_cube.filter("is_core").unionByName(flagged_by_search)
    )


def _with_node_id(locations: DataFrame) -> DataFrame:
    """Add ``node``: the cube's smallest core listing id, or a non-core location's own smallest id."""
    first_core_id = F.min(F.when(F.col("is_core"), F.col("first_id"))).alias(
        "first_core_id"
    )
    return checkpointed(
        with_group_aggregates(locations, _CUBE_KEY, first_core_id).selectExpr(
            *LOCATION_KEY,
            "listings",
            "is_core",
            "if(is_core, first_core_id, first_id) AS node"
        )
    )


def _premerge_nodes(locations: DataFrame, radius: float, leaf_spots: int) -> DataFrame:
    """Merge nodes that are connected through a small sample of their locations.

    This is only an optimization. The subsequent full search finds all remaining edges but skips
    matches in a location's own node, which after merging covers most matches in dense areas.
    """
    core_locations = locations.filter("is_core")
    samples = top_n_per_group(
        core_locations,
        _NODE_KEY,
        [F.xxhash64(*LOCATION_KEY), *LOCATION_KEY],
        SAMPLES_PER_NODE,
    )
    labels = _label_nodes(checkpointed(samples), radius, leaf_spots)
    merged = join_null_safe(core_locations, labels, _NODE_KEY).withColumn(
        "node", F.col("hotspot_id")
    )
    return checkpointed(
        merged.drop("hotspot_id").unionByName(locations.filter("NOT is_core"))
    )


def _label_nodes(locations: DataFrame, radius: float, leaf_spots: int) -> DataFrame:
    """Assign a ``hotspot_id`` to each node that is core or within ``radius`` of a core location."""
    core_locations = locations.filter("is_core").withColumn("last_node", F.col("node"))
    tree = LocationTree.build(
        core_locations,
        radius,
        leaf_spots,
        node=F.min("node"),
        last_node=F.max("last_node"),
    )
    # Core locations within the radius of each other are connected, so one node can represent them.
    neighbours = tree.within(
        locations,
        keep=[*_NODE_KEY, "is_core"],
        summary_width=radius,
        only_if="found.node != node OR found.last_node != node",
    )
    edges = checkpointed(
        neighbours.select(*_NODE_KEY, "is_core", F.col("found.node").alias("core_node"))
        .union(core_locations.select(*_NODE_KEY, "is_core", "last_node"))
        .distinct()
    )
    edges = edges.selectExpr(
        "*", "struct(node AS id, scope) AS a", "struct(core_node AS id, scope) AS b"
    )
    return (
        with_component(edges, "b", connected_components(edges.filter("is_core")))
        .groupBy(*_NODE_KEY)
        .agg(F.min("component.id").alias("hotspot_id"))
    )

"""Spatial analysis of listings by census tract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions import planar
from lodgelens.operators.components import connected_components, with_component
from lodgelens.operators.joins import join_null_safe, with_group_aggregates
from lodgelens.operators.polygon_join import with_edges
from lodgelens.operators.profiling import count_by_key
from lodgelens.operators.sizing import broadcast_if_small
from lodgelens.plans.silver import Geography
from lodgelens.plans.tracts import compute_adjacency
from lodgelens.schemas import ENTIRE_HOME, NEIGHBOURHOOD_KEY
from lodgelens.storage.scratch import checkpointed

# In degrees: the nearest-tract search radius, and the tolerance for treating distances as equal.
MAX_FALLBACK_DEGREES = 0.005
DISTANCE_TOLERANCE = 1e-12

DENSE_LISTINGS_PER_KM2 = 25

_CITY_TRACT_KEY = ["city", "tract_geoid"]
_LOCATION_KEY = ["city", "latitude", "longitude"]


def find_tracts_in_city_bbox(
    clean_listings: DataFrame, geography: Geography
) -> DataFrame:
    """Find the tracts whose bounding box overlaps that of a city's listings.

    ``intersects`` indicates whether the tract geometry itself intersects the city's bounding box.
    """
    city_bboxes = clean_listings.groupBy("city").agg(
        F.min("longitude").alias("west"),
        F.min("latitude").alias("south"),
        F.max("longitude").alias("east"),
        F.max("latitude").alias("north"),
    )
    city_bboxes = broadcast_if_small(
        city_bboxes.join(geography.cities.select("city", "shape_set"), "city")
    )
    overlap_template = (
        "{min_x} <= east AND {max_x} >= west AND {min_y} <= north AND {max_y} >= south"
    )
    intersects = F.expr(
        planar.intersects_box("edges", "west", "south", "east", "north")
    )
    return (
        with_edges(geography.parsed_tracts(city_bboxes))
        .filter(overlap_template.format_map(planar.bounds("edges")))
        .groupBy(*_CITY_TRACT_KEY)
        .agg(F.bool_or(intersects).alias("intersects"))
    )


def count_edition_changes(clean_listings: DataFrame, geography: Geography) -> DataFrame:
    """Count listings by their tract in the prior and current census editions."""
    editions = geography.cities.selectExpr(
        "city",
        "stack(2, prior_shape_set, false, shape_set, true) AS (shape_set, is_current)",
    )
    index = geography.index(
        geography.parsed_tracts(editions), "is_current", "tract_geoid"
    )
    locations = count_by_key(
        geography.covered(clean_listings), ["listing_id", *_LOCATION_KEY], "records"
    )
    is_current = F.col("is_current")
    geoid = F.col("tract_geoid")
    return (
        index.containing(locations, ["city"])
        .groupBy(*locations.columns)
        .agg(
            F.min(F.when(~is_current, geoid)).alias("prior_geoid"),
            F.min(F.when(is_current, geoid)).alias("tract_geoid"),
        )
        .groupBy("city", "prior_geoid", "tract_geoid")
        .agg(
            F.sum("records").alias("row_count"),
            F.count_distinct("listing_id").alias("listing_count"),
        )
        .withColumn("changed", ~geoid.eqNullSafe(F.col("prior_geoid")))
    )


def find_nearest_tracts(
    clean_listings: DataFrame,
    geography: Geography,
    max_distance: float = MAX_FALLBACK_DEGREES,
) -> DataFrame:
    """Find the nearest tract within ``max_distance`` degrees for locations outside every tract."""
    tracts = geography.parsed_tracts(geography.cities)
    index = geography.index(tracts, "tract_geoid").checkpointed()
    locations = count_by_key(geography.covered(clean_listings), _LOCATION_KEY)
    unmatched = (
        index.containing(locations, ["city"])
        .filter("tract_geoid IS NULL")
        .drop("tract_geoid")
    )

    min_distance = F.col("least")
    in_range = min_distance <= max_distance
    is_nearest = F.col("distance") <= min_distance + DISTANCE_TOLERANCE
    return (
        index.near(unmatched, ["city"], max_distance + DISTANCE_TOLERANCE)
        .groupBy(*unmatched.columns, "tract_geoid")
        .agg(F.min("distance").alias("distance"))
        .withColumn("least", F.min("distance").over(Window.partitionBy(*_LOCATION_KEY)))
        .groupBy(*unmatched.columns)
        .agg(
            F.min(F.when(in_range & is_nearest, F.col("tract_geoid"))).alias(
                "tract_geoid"
            ),
            F.min(
                F.when(min_distance < DISTANCE_TOLERANCE, 0.0).when(
                    in_range, min_distance
                )
            ).alias("distance_degrees"),
        )
    )


def build_crosswalk(silver: DataFrame) -> DataFrame:
    """Build a neighbourhood-tract crosswalk with listing-weighted shares in both directions."""
    pair_counts = checkpointed(
        silver.dropna(subset=["listing_id", "neighbourhood_cleansed", "tract_geoid"])
        .groupBy(*NEIGHBOURHOOD_KEY, "tract_geoid")
        .agg(F.count_distinct("listing_id").alias("listing_count"))
    )
    largest_first = F.struct(-F.col("listing_count"), "tract_geoid")
    neighbourhood_totals = pair_counts.groupBy(*NEIGHBOURHOOD_KEY).agg(
        F.sum("listing_count").alias("in_neighbourhood"),
        F.min_by("tract_geoid", largest_first).alias("main_geoid"),
    )
    with_tract_totals = with_group_aggregates(
        pair_counts, _CITY_TRACT_KEY, F.sum("listing_count").alias("in_tract")
    )
    return join_null_safe(
        with_tract_totals, neighbourhood_totals, NEIGHBOURHOOD_KEY
    ).selectExpr(
        *pair_counts.columns,
        "listing_count / in_neighbourhood AS share_of_neighbourhood",
        "listing_count / in_tract AS share_of_tract",
        "tract_geoid = main_geoid AS main_tract",
    )


def compute_supply_density(latest_silver: DataFrame, geography: Geography) -> DataFrame:
    """Compute each tract's listings per square kilometre of land, given one snapshot per city."""
    income_agg = F.max("median_income").alias("median_income")
    supply = (
        latest_silver.dropna(subset=["listing_id", "tract_geoid"])
        .groupBy(*_CITY_TRACT_KEY, "listing_id")
        .agg(F.bool_or(F.col("room_type") == ENTIRE_HOME).alias("entire"), income_agg)
        .groupBy(*_CITY_TRACT_KEY)
        .agg(
            F.count("*").alias("listing_count"),
            F.count_if("entire").alias("entire_homes"),
            income_agg,
        )
    )
    land_areas = (
        geography.city_tracts()
        .groupBy(*_CITY_TRACT_KEY)
        .agg(F.max("aland").alias("aland"))
    )
    return supply.join(land_areas, _CITY_TRACT_KEY, "left").selectExpr(
        *_CITY_TRACT_KEY,
        "listing_count",
        "entire_homes",
        "aland",
        "if(aland > 0, listing_count * 1e6 / aland, NULL) AS listings_per_km2",
        "median_income",
    )


def find_dense_regions(
    density: DataFrame, geography: Geography, threshold: float = DENSE_LISTINGS_PER_KM2
) -> DataFrame:
    """Group each city's adjacent dense tracts into regions using connected components.

    A tract is dense if it has at least ``threshold`` listings per square kilometre. Only the shapes
    of dense tracts are parsed, and each city is treated as a separate shape set.
    """
    dense_tracts = density.filter(F.col("listings_per_km2") >= threshold)
    dense_tracts = checkpointed(dense_tracts.select(*_CITY_TRACT_KEY, "listing_count"))
    shapes = geography.city_tracts().join(dense_tracts, _CITY_TRACT_KEY, "left_semi")
    adjacency = compute_adjacency(
        shapes.selectExpr("city AS shape_set", "tract_geoid AS geoid", "geometry_wkt")
    )
    graph_edges = adjacency.selectExpr(
        *(
            f"struct(geoid_{endpoint} AS tract_geoid, shape_set AS city) AS {endpoint}"
            for endpoint in "ab"
        )
    )
    members = with_component(
        dense_tracts, "struct(tract_geoid, city)", connected_components(graph_edges)
    )
    regions = with_group_aggregates(
        checkpointed(
            members.selectExpr(
                *dense_tracts.columns, "component.tract_geoid AS region_id"
            )
        ),
        ["region_id", "city"],
        F.count("*").alias("region_tracts"),
        F.sum("listing_count").alias("region_listings"),
    )
    return regions.drop("listing_count")

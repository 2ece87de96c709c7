"""Spatial queries on census tracts, tract assignment and listing proximity."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.jobs.editions import decode_intact
from lodgelens.plans import hotspots, income, neighbours, placement, tracts
from lodgelens.plans.listings import filter_to_latest_snapshot
from lodgelens.plans.silver import enrich_listings
from lodgelens.queries.inputs import QueryInputs
from lodgelens.storage.parquet import overwrite_and_read
from lodgelens.storage.scratch import resolve_output_folder


def tract_shapefile_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode binary shapefiles into a tract table, and record corrupt file pairs separately.

    Returns one row per shape. Each file pair is loaded in full or rejected, and a corrupt pair does
    not fail the job.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    file_pairs = QueryInputs(spark, data_dir).table("tract_shapefiles")
    decoded = decode_intact(file_pairs, output_folder / "damaged_shapefiles")
    stored = overwrite_and_read(decoded.drop("fault"), output_folder / "decoded_tracts")
    leading_columns = ["shapefile_id", "record_number"]
    excluded_columns = [*leading_columns, "namelsad", "awater", "geometry_wkt"]
    return stored.selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(excluded_columns)})"
    )


def tract_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tract's WKT and report its polygon and hole counts, bounds and area.

    Returns one row per shape, with a ``status`` of 'ok', 'empty' or 'unreadable'. Areas are in
    square degrees.
    """
    return tracts.describe_polygons(QueryInputs(spark, data_dir).table("tract_shapes"))


def tract_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of adjacent tracts.

    Returns one row per pair that shares a segment; a shared vertex is not enough.
    """
    return tracts.compute_adjacency(QueryInputs(spark, data_dir).table("tract_shapes"))


def tract_bbox_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a state's tracts by the bounding box of each city's listings.

    Returns one row per city and tract whose bounding boxes overlap. ``intersects`` indicates
    whether the tract geometry itself intersects the city's bounding box.
    """
    inputs = QueryInputs(spark, data_dir)
    return placement.find_tracts_in_city_bbox(inputs.clean(), inputs.geography())


def tract_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that a boundary update reassigns to another tract.

    Returns one row per city, prior tract and current tract, to distinguish boundary changes from
    market changes.
    """
    inputs = QueryInputs(spark, data_dir)
    return placement.count_edition_changes(inputs.clean(), inputs.geography())


def nearest_tract_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest tract for unmatched locations, such as those on borders or offshore.

    Returns one row per location that no tract contains. The tract is null if none is within 0.005
    degrees.
    """
    inputs = QueryInputs(spark, data_dir)
    return placement.find_nearest_tracts(inputs.clean(), inputs.geography())


def neighborhood_tract_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a listing-weighted crosswalk between neighbourhoods and tracts.

    Returns one row per pair, with weights for allocating a metric in either direction.
    """
    return placement.build_crosswalk(QueryInputs(spark, data_dir).silver())


def tract_supply_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listings per square kilometre by tract for each city's latest snapshot.

    Returns one row per city and tract with listings, including the tract's land area and income.
    """
    inputs = QueryInputs(spark, data_dir)
    geography = inputs.geography()
    latest_silver = enrich_listings(
        filter_to_latest_snapshot(inputs.clean()), geography
    )
    return placement.compute_supply_density(latest_silver, geography)


def dense_tract_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of tracts with dense rental supply.

    Returns one row per tract with at least 25 listings per square kilometre, including its region
    ID, for use in zone-based rules.
    """
    density = tract_supply_density(spark, data_dir)
    return placement.find_dense_regions(
        density, QueryInputs(spark, data_dir).geography()
    )


def tract_income_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed incomes for the current tracts from adjacent tracts.

    Returns one row per tract. ``fill_round`` is the number of hops the value was propagated, which
    indicates how reliable it is.
    """
    geography = QueryInputs(spark, data_dir).geography()
    shapes = geography.shapes.join(geography.cities, "shape_set", "left_semi")
    return income.impute_income_from_neighbours(
        shapes, income.clean_income(geography.income_lines)
    )


def competitors_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other listings within 500 metres of each current listing.

    Measures saturation independently of neighbourhood boundaries.
    """
    return neighbours.count_competitors(QueryInputs(spark, data_dir).current())


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current listing's five nearest comparable listings, as a revenue benchmark.

    Returns up to five rows per listing. Comparables have the same room type, are within one
    kilometre and report revenue.
    """
    return neighbours.find_comparables(QueryInputs(spark, data_dir).current())


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of current listings, regardless of neighbourhood or tract boundaries.

    Returns one row per current listing. A hotspot's core points are those with at least eight
    listings within 150 metres.
    """
    return hotspots.find_hotspots(QueryInputs(spark, data_dir).current())

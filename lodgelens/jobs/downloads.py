"""Read the silver job's inputs from a folder of raw downloads."""

from pyspark.sql import DataFrame

from lodgelens.operators.sizing import task_count
from lodgelens.plans.silver import Geography
from lodgelens.sources.bronze import BronzeFolder, city_sources
from lodgelens.sources.shapefile import as_tract_shapes, decode_shapefiles
from lodgelens.storage.scratch import materialize_to_parquet


class CorruptShapefileError(RuntimeError):
    """Raised for an unreadable shapefile, which would leave listings in its area without a tract."""


def read_geography(bronze: BronzeFolder) -> Geography:
    """Read census tracts and incomes for the configured cities, decoding each shapefile once."""
    decoded_df = decode_shapefiles(bronze.shapefile_pairs())
    # Each state is a single file, so repartition its tracts to parse them in parallel.
    decoded_df = materialize_to_parquet(
        decoded_df.repartition(task_count(bronze.folder.spark))
    )
    if (
        error_row := decoded_df.filter("fault IS NOT NULL")
        .select("shapefile", "fault")
        .first()
    ):
        raise CorruptShapefileError(f"{error_row.shapefile}: {error_row.fault}")
    cities_df = city_sources(bronze.folder.spark, bronze.cities)
    return Geography(as_tract_shapes(decoded_df), bronze.income_lines(), cities_df)


def read_downloads(bronze: BronzeFolder) -> tuple[DataFrame, Geography]:
    """Return the configured snapshots' raw records and the geography data used to enrich them."""
    return bronze.listing_records(), read_geography(bronze)

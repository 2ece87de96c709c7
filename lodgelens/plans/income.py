"""Median household income per census tract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_income
from lodgelens.operators.joins import union_by_name
from lodgelens.plans.tracts import find_adjacent_tracts
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet

# A census GEOID starts with its summary level (140 = tract) and ends in state, county and tract codes.
TRACT_GEOID_PREFIX = "1400000US"
TRACT_GEOID_LENGTH = 11

_TRACT_KEY = ["shape_set", "geoid"]


def clean_income(raw_income: DataFrame) -> DataFrame:
    """Parse tract-level rows into ``income_file``, ``tract_geoid`` and a numeric ``median_income``.

    Drops secondary header rows, other summary levels and malformed ids. Duplicate tracts are kept.
    """
    geo_id = F.col("geo_id")
    is_tract = geo_id.startswith(TRACT_GEOID_PREFIX) & geo_id.rlike(
        rf"US[0-9]{{{TRACT_GEOID_LENGTH}}}\z"
    )
    return raw_income.filter(is_tract).selectExpr(
        "income_file",
        f"right(geo_id, {TRACT_GEOID_LENGTH}) AS tract_geoid",
        f"{parse_income('b19013_001e')} AS median_income",
    )


def impute_income_from_neighbours(shapes: DataFrame, income: DataFrame) -> DataFrame:
    """Impute missing tract incomes with the mean of adjacent tracts, in breadth-first order.

    ``fill_round`` is 0 for a published income, otherwise the number of hops to the nearest tract
    with one. A BFS level is adjacent only to the levels directly before and after it, so each
    iteration reads just the last two levels and the edges of tracts with missing income.
    """
    published = income.groupBy(F.col("tract_geoid").alias("geoid")).agg(
        F.expr("avg(DISTINCT median_income)").alias("median_income")
    )
    with ScratchSpace(shapes.sparkSession) as scratch:
        tracts = scratch.write(
            shapes.select(*_TRACT_KEY).distinct().join(published, "geoid", "left")
        )
        missing_income = tracts.filter("median_income IS NULL").select(*_TRACT_KEY)
        edges = scratch.write(find_adjacent_tracts(shapes, missing_income))

        levels = [
            tracts.filter("median_income IS NOT NULL").withColumn(
                "fill_round", F.lit(0)
            )
        ]
        while not levels[-1].isEmpty():
            frontier = levels[-1].withColumnRenamed("geoid", "neighbour")
            next_level = (
                edges.join(frontier, ["shape_set", "neighbour"])
                .join(union_by_name(levels[-2:]), _TRACT_KEY, "left_anti")
                .groupBy(*_TRACT_KEY)
                .agg(F.avg("median_income").alias("median_income"))
            )
            levels.append(
                scratch.write(next_level).withColumn("fill_round", F.lit(len(levels)))
            )
        imputed = missing_income.join(union_by_name(levels), _TRACT_KEY, "left")
        return materialize_to_parquet(
            imputed.unionByName(levels[0]).withColumnRenamed("geoid", "tract_geoid")
        )

"""Single-pass data profiling checks for any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(
    df: DataFrame,
    columns_by_label: Mapping[str, str],
    by: Sequence[str] = (),
    percent: bool = False,
) -> DataFrame:
    """Compute ``total_rows`` and a null rate, ``pct_null_<label>``, for each ``label: column``.

    Rates are fractions, or percentages rounded to two decimals if ``percent`` is set. They are null
    when there are no rows.
    """
    total = F.count("*")

    def null_rate(column: str) -> Column:
        null_count = total - F.count(column)
        if percent:
            return F.round(F.try_divide(100 * null_count, total), 2)
        return F.try_divide(null_count, total)

    null_rates = [
        null_rate(column).alias(f"pct_null_{label}")
        for label, column in columns_by_label.items()
    ]
    return df.groupBy(*by).agg(total.alias("total_rows"), *null_rates)


def count_by_key(
    df: DataFrame, keys: Sequence[str], output_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_column))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls compare as equal."""
    return count_by_key(df, keys).filter("row_count > 1")


def value_ranges(df: DataFrame, columns_by_label: Mapping[str, str]) -> DataFrame:
    """Return one row with ``min_<label>`` and ``max_<label>`` for each ``label: column``."""
    agg_exprs = []
    for label, column in columns_by_label.items():
        agg_exprs += [
            F.min(column).alias(f"min_{label}"),
            F.max(column).alias(f"max_{label}"),
        ]
    return df.agg(*agg_exprs)

"""Optimisations for small inputs. Each checks the size first and has a fallback for larger ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.sql import matches_any
from lodgelens.session import is_local

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 8 * 2**20
MAX_FILTER_KEYS = 200
SMALL_INPUT_BYTES = 8 * 2**20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate ``df`` and mark it for broadcast if small; otherwise return it unchanged.

    Spark cannot tell in advance that an aggregate of a large table is tiny, and would shuffle the
    other side of the join before finding out.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return df
    if head.num_rows == 0:
        return df.limit(0)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_FILTER_KEYS
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all of its columns.

    Up to ``max_keys`` keys are inlined as a filter, which enables partition pruning and row group
    skipping. Larger key sets fall back to a semi join.
    """
    key_rows = keys.take(max_keys + 1)
    if len(key_rows) > max_keys:
        return df.join(keys, keys.columns, "left_semi")
    return df.filter(matches_any(keys.columns, key_rows))


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching every path from the JVM."""
    return len(df._jdf.inputFiles())


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` reads from files totalling at most ``SMALL_INPUT_BYTES``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(n).stats().sizeInBytes())) for n in range(sources.size())
    )
    return sum(sizes) <= SMALL_INPUT_BYTES and count_input_files(df) > 0


def task_count(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy, allowing for a cluster that may scale up."""
    context = spark.sparkContext
    if is_local(context.master):
        return context.defaultParallelism
    return max(
        context.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a compute-heavy input if it has fewer files than there are cores."""
    spark = df.sparkSession
    if 0 < count_input_files(df) < spark.sparkContext.defaultParallelism:
        return df.repartition(task_count(spark))
    return df

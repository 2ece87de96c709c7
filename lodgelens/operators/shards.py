"""A partitioning scheme shared by a join and the partitioned write that follows it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.sizing import broadcast_if_small, task_count

# Minimum shard size. Smaller shards would produce small files, and a single key could exceed them.
FEW_ROWS = 20_000


def estimate_rows_per_partition(rows: DataFrame) -> int:
    """Estimate how many rows fit in the advisory partition size, using Spark's default row size."""
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return max(advisory_bytes // rows._jdf.schema().defaultSize(), 1)


@dataclass(frozen=True)
class Shards:
    """A layout that packs groups contiguously into ``count`` partitions of about ``size`` rows.

    Large groups span several partitions and small ones share a partition, so no group becomes a hot
    key or is spread over more partitions than its size requires. ``spans`` has one row per group.
    """

    group_by: Sequence[str]
    spans: DataFrame
    size: int
    count: int

    @classmethod
    def fit(cls, counts: DataFrame, group_by: Sequence[str], max_rows: int) -> Shards:
        """Plan shards of ``FEW_ROWS`` to ``max_rows`` rows from each group's summed ``count``."""
        groups = counts.groupBy(F.xxhash64(*group_by).alias("_group"))
        group_sizes = groups.agg(F.sum("count").alias("_rows"))
        start_offset = F.sum("_rows").over(Window.orderBy("_group")) - F.col("_rows")
        spans = broadcast_if_small(group_sizes.withColumn("_start", start_offset))
        total_rows = spans.agg(F.sum("_rows")).first()[0] or 1
        shard_size = max(
            min(math.ceil(total_rows / task_count(counts.sparkSession)), max_rows),
            FEW_ROWS,
        )
        # Use at least two shards: Spark only joins in a single partition if it estimates both sides as small.
        return cls(
            group_by, spans, shard_size, max(math.ceil(total_rows / shard_size), 2)
        )

    def deal(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition rows by ``_shard``, hashing ``key`` to pick one of their group's shards.

        Two tables sharded the same way join without another shuffle if ``_shard`` is a join key.
        """
        rows_with_spans = rows.join(
            self.spans, F.xxhash64(*self.group_by) == F.col("_group"), "left"
        )
        shard_expr = (
            f"int((_start + pmod(xxhash64({key}), _rows)) div {self.size}) AS _shard"
        )
        sharded = rows_with_spans.selectExpr(
            "* EXCEPT (_group, _rows, _start)", shard_expr
        )
        return sharded.repartitionById(self.count, "_shard")

"""Source mixing to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.frames import TEXT, let, pack_columns, unpack_columns
from lodgelens.operators.joins import join_null_safe
from lodgelens.operators.sizing import broadcast_if_small, task_count
from lodgelens.storage.scratch import materialize_to_parquet

TEMPERATURE = 2.0
SEED = 0

# A document's copies are generated in chunks of this size, which can be spread across tasks.
_COPIES_PER_CHUNK = 256
# The Poisson probability mass outside these bounds is negligible at double precision.
_POISSON_LOWER_BOUND = "greatest(0L, floor(rate - 10 * sqrt(rate)))"
_POISSON_UPPER_BOUND = "ceil(rate + 10 * sqrt(rate) + 12)"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share, and shuffle the result.

    A document's copy count is Poisson-distributed, with its source's rate as the mean (see
    ``compute_source_rates``). The count is the inverse CDF at a hash of ``seed``, ``doc_id`` and
    ``text``, so task retries are deterministic and rows with equal ``doc_id`` and ``text`` get the
    same draw. Returns the rows with a zero-based ``copy`` index, ordered by a pseudo-random
    ``shuffle_key``.
    """
    rates = compute_source_rates(docs, weights, temperature, epochs)
    distributions = rates.selectExpr(
        "source", "rate", f"{_poisson_scan('0D')}.mass AS whole_mass"
    )
    df = pack_columns(docs, "source", f"xxhash64({seed}L, doc_id, {TEXT}) AS draw")
    df = join_null_safe(df, broadcast_if_small(distributions), ["source"])

    uniform_sql = "shiftrightunsigned(draw, 11) / pow(2, 53)"
    copy_count_sql = f"{_poisson_scan(f'{uniform_sql} * whole_mass')}.quantile"
    chunk_sql = f"struct(first, least(first + {_COPIES_PER_CHUNK}, n) - 1 AS last)"
    chunks_sql = f"transform(if(n > 0, sequence(0L, n - 1, {_COPIES_PER_CHUNK}L), array()), first -> {chunk_sql})"
    df = df.selectExpr("*", f"inline({let('n', copy_count_sql, chunks_sql)})")
    if not rates.filter(F.col("rate") > _COPIES_PER_CHUNK).isEmpty():
        df = df.repartition(task_count(docs.sparkSession), "draw", "first")

    df = df.selectExpr("*", "explode(sequence(first, last)) AS copy")
    return unpack_columns(df, copy="copy", shuffle_key="xxhash64(draw, copy)").orderBy(
        "shuffle_key"
    )


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute ``n_chars``, ``target_share`` and the sampling ``rate`` for each ``source``.

    Shares are measured in characters, and the target total is ``epochs`` times the input size.
    They are proportional to ``weights`` if given, with zero for unlisted sources, and otherwise to
    source size raised to 1 / ``temperature``. Null is treated as a regular source. The share of a
    source with no text is redistributed among the others.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "the temperature must be positive; epochs and weights, zero or more"
        )
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.expr(TEXT))).alias("n_chars"))
    weight = (
        F.pow("n_chars", 1 / temperature)
        if weights is None
        else _source_weight(weights)
    )
    sizes = materialize_to_parquet(
        sizes.withColumn("weight", F.when(F.col("n_chars") > 0, weight))
    )
    total_chars, total_weight = sizes.agg(F.sum("n_chars"), F.sum("weight")).first()
    share = F.coalesce(F.try_divide("weight", F.lit(total_weight or 0.0)), F.lit(0.0))
    rate = share * (epochs * (total_chars or 0)) / F.greatest("n_chars", F.lit(1))
    return sizes.select(
        "source", "n_chars", share.alias("target_share"), rate.alias("rate")
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    non_null_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    sources = F.lit(list(non_null_weights)).cast("array<string>")
    lookup = F.map_from_arrays(
        sources, F.lit(list(non_null_weights.values())).cast("array<double>")
    )
    null_case = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return null_case.otherwise(F.try_element_at(lookup, F.col("source").cast("string")))


def _poisson_scan(target_mass: str) -> str:
    """Build SQL that accumulates the unnormalized Poisson CDF with mean ``rate``.

    The result holds the total ``mass`` and the ``quantile``, the count at which the running sum
    exceeds ``target_mass``. Terms are scaled relative to the first, because ``exp(-rate)``
    underflows to zero for large rates.
    """
    return f"""aggregate(
        sequence({_POISSON_LOWER_BOUND}, {_POISSON_UPPER_BOUND}),
        struct(1D AS term, 0D AS mass, {_POISSON_LOWER_BOUND} AS quantile),
        (so_far, k) -> struct(
            so_far.term * rate / (k + 1) AS term,
            so_far.mass + so_far.term AS mass,
            if(so_far.mass + so_far.term <= {target_mass}, k + 1, so_far.quantile) AS quantile))"""

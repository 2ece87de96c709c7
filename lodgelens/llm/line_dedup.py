"""Removal of boilerplate lines that appear on many sites. Uses only built-in Spark functions.

A line repeated a million times on one site may be content, whereas a line shared by many unrelated
sites is a cookie banner or a footer. Lines are therefore filtered by distinct site count rather
than by frequency.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.frames import (
    ROW_KEY,
    TEXT,
    passthrough_column,
    indices,
    let,
    pack_columns,
    unpack_columns,
)
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet

MIN_SITES = 10
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_ERROR_MARGIN_SIGMAS = 8
_LINES = rf"split({TEXT}, '\n')"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from every ``text``.

    Returns each row with its cleaned ``text``, its ``n_lines`` before cleaning and the zero-based
    indices of its ``removed_lines``. Lines are split on LF and compared after trimming spaces, tabs
    and CRs. Blank lines and null texts are preserved. Documents with a null site are cleaned but
    do not contribute to site counts. Duplicate rows do not affect the counts either.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.write(hash_lines(docs, site))
        boilerplate = scratch.write(find_frequent_lines(lines, min_sites, sketch_bits))
        # Both join sides are materialized, so Spark can split partitions skewed by a hot line.
        matches = lines.join(boilerplate.hint("shuffle_hash"), "line_hash", "left_semi")
        removals = materialize_to_parquet(
            matches.groupBy("row_key").agg(F.collect_set("number").alias("numbers"))
        )

    df = pack_columns(docs, f"{ROW_KEY} AS row_key")
    df = df.join(removals.hint("shuffle_hash"), "row_key", "left")
    content_lines_sql = (
        f"transform(array_except({indices('size(lines)')}, numbers), n -> lines[n])"
    )
    cleaned_text_sql = let("lines", _LINES, rf"array_join({content_lines_sql}, '\n')")
    return unpack_columns(
        df.withColumn("text", passthrough_column("text")),
        text=f"if(numbers IS NULL, text, {cleaned_text_sql})",
        n_lines=f"if({TEXT} = '', 0, size({_LINES}))",
        removed_lines="coalesce(sort_array(numbers), array())",
    )


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return ``row_key``, ``site``, ``number`` and ``line_hash`` for each non-blank line."""
    df = docs.select("doc_id", "text", F.col(site).cast("string").alias("site"))
    keyed_df = df.selectExpr(f"{ROW_KEY} AS row_key", "site", "text")
    lines = keyed_df.selectExpr(
        "row_key", "site", f"posexplode({_LINES}) AS (number, line)"
    )
    lines = lines.withColumn("line", F.expr(r"btrim(line, ' \t\r')")).filter(
        "line != ''"
    )
    return lines.selectExpr(
        "row_key", "site", "number", "unhex(md5(line)) AS line_hash"
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``sites`` and ``is_exact`` for lines on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of the sites per line, and the aggregation merges the
    sketches, so a line on a million sites costs a few kilobytes per task. Only lines whose estimate
    is within the error margin of the threshold are recounted exactly.
    """
    margin = 1 + _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    lines = lines.filter("site IS NOT NULL")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    approx_counts = materialize_to_parquet(
        approx_counts.filter(F.col("sites") >= min_sites - margin)
    )

    is_above_margin = F.col("sites") > min_sites + margin
    # Deduplicate first so a borderline line has few rows, however often its sites repeat it.
    line_sites = lines.select("line_hash", "site").distinct()
    borderline = line_sites.join(
        approx_counts.filter(~is_above_margin).hint("shuffle_hash"), "line_hash"
    )
    exact_counts = borderline.groupBy("line_hash").agg(F.count("*").alias("sites"))
    exact_counts = exact_counts.filter(F.col("sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return exact_counts.unionByName(
        approx_counts.filter(is_above_margin).withColumn("is_exact", F.lit(False))
    )

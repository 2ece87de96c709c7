"""Tests for the operators' large-data code paths, triggered by lowering size thresholds."""

import random

import pytest
from pyspark.sql import functions as F

from lodgelens.operators.components import connected_components
from lodgelens.operators.ranking import ntile_sql, quantile_inputs_sql
from lodgelens.operators.sizing import broadcast_if_small, filter_by_keys
from lodgelens.schemas import create_small_df
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("task_edges", [10_000, 20])
def test_connected_components_on_chain_star_and_pair(spark, task_edges):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1050, spoke) for spoke in range(1000, 1100))]
    edges += [(-1, -2), (-2, -1), (7000, 7000), (None, 5)]
    actual_df = connected_components(
        create_small_df(spark, edges, {"a": "int", "b": "int"}), task_edges
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(1000, 1100), 1000)
        | {-1: -2, -2: -2}
    )
    assert_same_rows(actual_df, expected.items())


@pytest.mark.parametrize("range_bits", [1, 4, 9])
def test_ntile_sql_matches_builtin_ntile(spark, range_bits):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id < 15 THEN floor(log2(id + 1)) WHEN id % 3 > 0 THEN 9 END AS city",
        "if(id % 7 = 0, NULL, if(id % 2 = 0, 5, pmod(hash(id), 50))) AS income",
    )
    query = ntile_sql("{rows}", "city", ["income", "id"], 3, "tile", range_bits)
    window_expr = "ntile(3) OVER (PARTITION BY city ORDER BY income NULLS LAST, id)"
    assert_same_rows(
        spark.sql(query, rows=df), df.selectExpr("city", "id", "income", window_expr)
    )


def test_clamping_preserves_exact_quantiles_and_reduces_cardinality(spark):
    df = spark.range(40_001).selectExpr(
        "CASE WHEN id < 10 THEN 'few' WHEN id % 3 = 0 THEN 'tied' END AS kind",
        "if(id % 11 = 0, NULL, double(if(kind = 'tied', id % 4, hash(id)))) AS amount",
    )
    quantiles = {"low": 0.25, "middle": 0.5}
    query = quantile_inputs_sql(
        "{rows}", ["kind"], "amount", quantiles, large_group=1000
    )
    clamped_df = spark.sql(query, rows=df)
    assert_same_rows(
        clamped_df.groupBy("kind").agg(
            *(F.percentile(name, q) for name, q in quantiles.items())
        ),
        df.groupBy("kind").agg(
            *(F.percentile("amount", q) for q in quantiles.values())
        ),
    )
    assert clamped_df.select("middle").distinct().count() < 200


@pytest.mark.parametrize("max_keys", [200, 1])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(spark, max_keys):
    schema = {"name": "string", "number": "int"}
    keys = [("it's", 1), ("back\\slash", 2), (None, 3), ("${spark.app.name}", 4)]
    df = create_small_df(spark, [*keys, ("it's", 1), ("it's", 2)], schema)
    filtered_df = filter_by_keys(df, create_small_df(spark, keys, schema), max_keys)
    assert_same_rows(filtered_df, [keys[0], keys[0], keys[1], keys[3]])


def test_broadcast_if_small_respects_max_rows(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert_same_rows(broadcast_if_small(df, max_rows=10), df)

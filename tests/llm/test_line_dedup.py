import random

import duckdb
import pyarrow.parquet as pq

from lodgelens.llm import definitions, queries
from lodgelens.llm.line_dedup import hash_lines, remove_boilerplate, find_frequent_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [(n, f"menu of one site\nown {n}", None, "a") for n in range(20)]
    rows += [
        (20, "cookies\nfirst\n\non two\n", None, "a"),
        (21, "second\n\n \tcookies\r\non two\ncookies", None, "b"),
        (22, "cookies", None, "c"),
        (23, "on two\ncookies\n\nno site", None, None),
    ]
    result = remove_boilerplate(make_documents(spark, rows), min_sites=3).collect()
    assert {
        row.doc_id: (row.text, row.n_lines, row.removed_lines) for row in result
    } == {
        **{n: (f"menu of one site\nown {n}", 2, []) for n in range(20)},
        20: ("first\n\non two\n", 5, [0]),
        21: ("second\n\non two", 5, [2, 4]),
        22: ("", 1, [0]),
        23: ("on two\n\nno site", 4, [1]),
    }


def test_estimates_near_threshold_are_replaced_by_exact_counts(spark):
    site_counts = {f"line {n_sites}": n_sites for n_sites in [3, *range(190, 211), 900]}
    rng = random.Random(0)
    rows = [
        (0, line, None, f"site {site}")
        for line, n_sites in site_counts.items()
        for site in rng.sample(range(10**6), n_sites)
    ]
    # This sketch has several percent error, so estimates alone would misclassify some lines.
    result = find_frequent_lines(
        hash_lines(make_documents(spark, rows)), 200, sketch_bits=7
    ).collect()
    assert sorted(row.sites for row in result if row.is_exact) == list(range(200, 211))
    assert [600 < row.sites < 1200 for row in result if not row.is_exact] == [True]


def test_matches_sql_definition_on_sample_data(spark, sample_tables):
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(sample_tables / "sf0.01/documents.parquet")
    )
    expected = connection.sql(definitions.WITHOUT_BOILERPLATE)
    result = queries.without_boilerplate(spark, str(sample_tables / "sf0.01"))
    assert result.columns == expected.columns
    assert sorted(result.collect()) == sorted(expected.fetchall())


def test_edge_case_texts_and_colliding_columns(spark):
    long_text = "\n".join(f"banner\nline {n}" for n in range(50_000))
    rows = [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "banner\nx", None, "a")] * 2 + [(50, "y\nbanner", None, "b")]
    rows += [(None, "banner\nz", None, "b"), (51, long_text, None, None)]
    docs = with_colliding_columns(make_documents(spark, rows), "N_LINES")
    result = remove_boilerplate(docs, min_sites=2).collect()

    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "x"),
        (50, "x"),
        (50, "y"),
        (None, "z"),
    ]
    expected.append((51, long_text.replace("banner\n", "")))
    assert sorted(((row.doc_id, row.text) for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert max(row.n_lines for row in result) == 100_000
    assert_colliding_columns_preserved(result)


def test_empty_input(spark):
    assert remove_boilerplate(make_documents(spark, [])).collect() == []

import random

import pytest

from lodgelens.llm.url_filter import Rule, UrlFilter
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    physical_plan,
    random_text,
    with_colliding_columns,
)


def make_labelled_urls(spark, seed: int, count: int):
    """Generate labelled URLs with unique hosts. A keyword in the host or path marks blocked URLs."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        site, page = random_text(seed * 10**6 + i, 2).split()
        category = rng.choice(["casino", "pills", "path", *["fine"] * 9])
        topic = (
            category
            if category in ("casino", "pills")
            else rng.choice(["news", "wiki", "recipes"])
        )
        section = (
            "free-download" if category == "path" else rng.choice(["article", "about"])
        )
        rows.append(
            (f"https://{site}{topic}.example/{section}/{page}", category != "fine")
        )
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def url_filter(spark):
    nulls_df = spark.createDataFrame(
        [(None, True), ("http://a.example", None)], ["url", "blocked"]
    )
    return UrlFilter.fit(
        make_labelled_urls(spark, 1, 900).union(nulls_df), max_labels=600
    )


def test_classifies_held_out_urls_accurately_without_shuffle(spark, url_filter):
    predictions_df = url_filter.judge(make_labelled_urls(spark, 2, 500))
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions_df.collect())
        >= 495
    )
    assert "Exchange" not in physical_plan(predictions_df)


def test_longest_matching_rule_overrides_model(spark, url_filter):
    rules = [
        Rule("allow", "com"),
        Rule("block", "example.com", "/en/"),
        Rule("allow", "www.example.com", "/en/"),
        Rule("block", "a.test", "/"),
        Rule("allow", "test", "/ab"),
    ]
    expected = {
        "http://casino-pills.com/free-download/": ("com/", "allow"),
        "http://casino-pills.com": (None, "block"),
        "http://news.EXAMPLE.com/en/article": ("example.com/en/", "block"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://badexample.com/en/": ("com/", "allow"),
        "http://a.www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://a.test/ab": ("a.test/", "block"),
        "http://wiki.example/article/x?u=http://example.com/en/": (None, "allow"),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    actual = url_filter.judge(urls_df, rules).collect()
    assert {row.url: (row.rule, row.verdict) for row in actual} == expected


def test_edge_case_rows_and_colliding_columns(spark, url_filter):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.com/a": ("", ""),
        "://": ("", ""),
        "x://ÄB.Com:80#/frag": ("Äb.com:80", ""),
        "a\n://b://C\n/d?e": ("b:", "//C\n/d"),
        "file:///" + "é" * 100_000: ("", "/" + "é" * 100_000),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected] * 2, "url string")
    urls_df = with_colliding_columns(urls_df, "host", "features", "probability")
    actual = url_filter.judge(urls_df).collect()
    assert len(actual) == 2 * len(set(actual))
    assert {row.url: (row.host, row.path) for row in actual} == expected
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_score <= 1
        for row in actual
    )
    assert_colliding_columns_preserved(actual)


def test_handles_empty_input_and_single_class_training_data(spark, url_filter):
    urls_df = make_labelled_urls(spark, 3, 30)
    assert url_filter.judge(urls_df.limit(0)).collect() == []
    assert (
        UrlFilter.fit(urls_df.limit(0))
        == UrlFilter.fit(urls_df.filter("blocked"))
        == UrlFilter()
    )
    assert {row.verdict for row in UrlFilter().judge(urls_df).collect()} == {"allow"}

import math
from collections import Counter

import pytest

from lodgelens.llm.__main__ import main
from lodgelens.llm.mixing import mix_sources, compute_source_rates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)

SOURCE_SIZES = {"large": 3600, "medium": 900, None: 100}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return make_documents(
        spark, [(n, f"{n:010}", None, source) for n, source in enumerate(sources)]
    )


def poisson_quantile(mean: float, probability: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def expected_copies(docs, rates: dict) -> Counter:
    draws = docs.selectExpr(
        "doc_id", "source", "xxhash64(0L, doc_id, text) AS draw"
    ).collect()
    uniform_draws = [(row, (row.draw % 2**64 >> 11) / 2**53) for row in draws]
    return +Counter(
        {row.doc_id: poisson_quantile(rates[row.source], u) for row, u in uniform_draws}
    )


def test_target_shares_are_proportional_to_sqrt_of_source_size(docs):
    actual = {
        row.source: (row.target_share, row.rate)
        for row in compute_source_rates(docs).collect()
    }
    assert actual["large"] == pytest.approx((0.6, 0.6 * 4600 / 3600))
    assert actual["medium"] == pytest.approx((0.3, 0.3 * 4600 / 900))
    assert actual[None] == pytest.approx((0.1, 4.6))


def test_copy_counts_match_poisson_quantiles_and_source_weights(docs):
    mixed = mix_sources(
        docs, {"large": 1, "medium": 2, None: 1, "absent": 5}, epochs=2
    ).collect()
    rates = {"large": 2300 / 3600, "medium": 4600 / 900, None: 23}
    copy_counts = Counter(row.doc_id for row in mixed)
    assert copy_counts == expected_copies(docs, rates)
    expected_keys = {
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    }
    assert {(row.doc_id, row.copy) for row in mixed} == expected_keys
    target_counts = {"large": 2300, "medium": 4600, None: 2300}
    assert Counter(row.source for row in mixed) == pytest.approx(
        target_counts, rel=0.07
    )


def test_tiny_source_is_upsampled_thousands_of_times(spark):
    docs = make_documents(
        spark, [(0, "x" * 9998, None, "large"), (1, "y", None, "tiny"), (2, "z")]
    )
    mixed = mix_sources(docs, {"tiny": 3, None: 1}).collect()
    expected = expected_copies(docs.filter("doc_id > 0"), {"tiny": 7500, None: 2500})
    assert Counter(row.doc_id for row in mixed) == expected
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)


def test_shuffle_order_depends_only_on_seed(docs):
    mixed = mix_sources(docs).collect()
    assert mixed == mix_sources(docs.repartition(7, "source")).collect()
    assert mixed != mix_sources(docs, seed=1).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(row.source == "large" for row in mixed[:500]) == pytest.approx(
        300, abs=45
    )


def test_cli_saves_one_epoch_of_sample_data(spark, sample_tables, tmp_path):
    main(
        [
            "mix",
            "--data",
            str(sample_tables / "sf0.01"),
            "--save",
            str(tmp_path / "mix"),
        ]
    )
    docs = spark.read.parquet(str(sample_tables / "sf0.01/documents.parquet"))
    mixed = spark.read.parquet(str(tmp_path / "mix")).select(*docs.columns).collect()
    assert set(mixed) < set(docs.collect())
    assert len(mixed) == pytest.approx(docs.count(), rel=0.1)


def test_edge_case_rows_and_colliding_columns(spark):
    rows = [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None, "a"),
        *[(70, "twice", None, "a")] * 2,
        (71, None, None, "mute"),
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "copy")
    mixed = mix_sources(docs, epochs=20).collect()
    assert {row.doc_id for row in mixed} == {*range(len(EDGE_CASE_TEXTS)), None, 70}
    assert set(Counter(row.copy for row in mixed if row.doc_id == 70).values()) == {2}
    assert_colliding_columns_preserved(mixed)


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(spark, docs):
    assert mix_sources(make_documents(spark, [])).collect() == []
    assert mix_sources(docs, {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, {"large": -1})

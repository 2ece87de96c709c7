import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgelens.llm import queries
from lodgelens.llm.block_max_wand import (
    BLOCK_DOCS,
    Bm25,
    ShardSearch,
    build_inverted_index,
)
from lodgelens.llm.search import SHARD_BYTES, SearchIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_colliding_columns,
    words_of,
)


def generate_zipf_texts(count: int) -> list[str]:
    rng, ranks = random.Random(0), range(1, 400)
    weights = [1 / rank for rank in ranks]
    lengths = [int(rng.lognormvariate(2.5, 1)) for _ in range(count)]
    return [
        " ".join(f"w{rank}" for rank in rng.choices(ranks, weights, k=n))
        for n in lengths
    ]


def assert_equals_brute_force(
    actual, docs: list[tuple], query_rows: list[tuple], k: int
) -> None:
    bags = [(doc_id, Counter(words_of(text))) for doc_id, text in docs]
    doc_freqs = Counter(word for _, bag in bags for word in bag)
    idf = {
        word: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5))
        for word, n in doc_freqs.items()
    }
    mean_length = sum(bag.total() for _, bag in bags) / len(bags)

    def compute_bm25(words: set, bag: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / mean_length)
        return math.fsum(
            idf[w] * bag[w] * 2.2 / (bag[w] + length_norm) for w in words & bag.keys()
        )

    expected = []
    for query_id, words in (
        (query_id, set(words_of(text))) for query_id, text in query_rows
    ):
        top_k = sorted((-compute_bm25(words, bag), doc_id) for doc_id, bag in bags)[:k]
        expected += [
            (query_id, n, doc_id, -neg_score)
            for n, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    actual, expected = sorted(actual.collect()), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-7
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 14_000])
def test_results_match_brute_force_regardless_of_shard_size(spark, shard_bytes):
    texts = generate_zipf_texts(1300)
    docs = list(enumerate(texts + texts[:1] * 200))
    index = SearchIndex.build(make_documents(spark, docs, partitions=2), shard_bytes)
    assert index.n_shards == 2 or index.n_shards >= 32
    assert_equals_brute_force(
        index.search(make_documents(spark, docs[::30]), k=5), docs, docs[::30], 5
    )


def test_search_skips_most_blocks():
    texts = generate_zipf_texts(40 * BLOCK_DOCS)
    shard, query_index = (
        build_inverted_index(
            pa.record_batch({"doc_id": range(len(batch)), "text": batch})
        ).to_struct_array()[0]
        for batch in (texts, texts[:100])
    )
    idf = np.log1p([int(term[1:]) / 4 for term in query_index["terms"].as_py().split()])
    search = ShardSearch(shard, query_index, idf, 20, Bm25())
    assert len(search.top(1, np.zeros(100)).query) == sum(map(bool, texts[:100]))
    assert search.blocks_read < 100 * 40 / 2


def test_similar_documents_match_brute_force_on_sample_data(spark, sample_tables):
    table = pq.read_table(sample_tables / "sf0.001/documents.parquet").to_pydict()
    docs = list(zip(table["doc_id"], table["text"]))
    actual_df = queries.similar_documents(spark, str(sample_tables / "sf0.001"))
    assert_equals_brute_force(
        actual_df, docs, [doc for doc in docs if doc[0] % 20 == 0], 10
    )


def test_edge_case_rows_and_colliding_columns(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, random_text(0, 100_000)),
        *[(51, "x twice")] * 2,
        (51, "x"),
    ]
    query_rows = [*docs, (60, "unheard words")]
    index = SearchIndex.build(
        with_colliding_columns(make_documents(spark, [*docs, (None, "x")]), "index")
    )
    actual_df = index.search(
        with_colliding_columns(
            make_documents(spark, [*query_rows, (None, "x")]), "block"
        )
    )
    assert_equals_brute_force(actual_df, docs, query_rows, 10)


def test_input_without_rows_or_terms_returns_no_results(spark):
    empty_df, no_terms_df, one_term_df = (
        make_documents(spark, rows, 1) for rows in ([], [(0, "!")], [(0, "word")])
    )
    for docs, query_df in (
        (empty_df, one_term_df),
        (one_term_df, empty_df),
        (no_terms_df, one_term_df),
        (one_term_df, no_terms_df),
    ):
        assert SearchIndex.build(docs).search(query_df).collect() == []

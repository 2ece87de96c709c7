from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgelens.llm import queries
from lodgelens.llm.arrays import splitmix64
from lodgelens.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from lodgelens.llm.near_dedup import (
    BLOCK_BYTES,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    replace_random_words,
    random_text,
    with_colliding_columns,
    words_of,
)


def bag_of(text: str) -> Counter:
    words = words_of(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_classes(texts: list[str]) -> dict[int, int]:
    bags = list(map(bag_of, texts))
    classes = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if classes[a] != classes[b] and not bags[a].keys().isdisjoint(bags[b]):
            if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
                merged = {classes[a], classes[b]}
                classes = [
                    min(merged) if class_id in merged else class_id
                    for class_id in classes
                ]
    return dict(enumerate(classes))


@pytest.mark.parametrize(
    "ours, theirs",
    [
        ([1, 1, 1, 0], [1, 1, 0, 1]),
        ([3], [5]),
        ([7, 2, 100], [6, 40, 77]),
        ([10**6, 1], [600_001, 9]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(ours, theirs):
    n_trials, n_hashes = 150, 64
    weights = np.tile([ours, theirs], (n_trials, 1))
    bag_idx, element_idx = np.nonzero(weights)
    hashes = splitmix64((bag_idx // 2 * 10 + element_idx + 1).astype(np.uint64))
    signatures = compute_signatures(
        Bags(bag_idx, hashes, weights[bag_idx, element_idx]), 2 * n_trials, n_hashes
    )
    expected = np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        expected, abs=0.02
    )


def test_signatures_are_independent_of_batching():
    texts = [
        "one",
        "ha " * 50 + random_text(0, 9),
        random_text(1, 300),
        random_text(2, 40_000),
    ]
    batch_signatures = compute_signatures(
        build_shingle_bags(pa.array(texts), 5), len(texts), 160
    )
    for text, expected in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 1, 160)[0]
            == expected
        ).all()


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 8000])
def test_classes_match_brute_force(spark, block_bytes):
    base = random_text(0, 120)
    passage = random_text(1, 100)
    chain = [random_text(2, 100)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(replace_random_words(base, n, n % 5) for n in range(90)),
        *(f"{passage} {random_text(100 + n, 8 + n // 2)}" for n in range(50)),
        *chain,
        *(random_text(200 + n, 50) for n in range(20)),
        # Identical shingle sets with different shingle counts.
        *("one two three four five " * repeats for repeats in (10, 11, 40, 45, 200)),
    ]
    actual_df = near_duplicate_classes(
        make_documents(spark, enumerate(texts)), block_bytes=block_bytes
    )
    expected = brute_force_classes(texts)
    sizes = Counter(expected.values())
    assert sorted(actual_df.collect()) == [
        (n, class_id, sizes[class_id]) for n, class_id in expected.items()
    ]


def test_classes_match_brute_force_on_sample_data(spark, sample_tables):
    docs = (
        pq.read_table(sample_tables / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    ids = docs["doc_id"]
    classes = brute_force_classes(docs["text"])
    actual = queries.near_duplicates(spark, str(sample_tables / "sf0.001")).collect()
    assert sorted(actual) == [
        (ids[doc_idx], ids[canonical_idx]) for doc_idx, canonical_idx in classes.items()
    ]


def test_edge_case_rows_and_colliding_columns(spark):
    long_text = random_text(0, 100_000)
    threshold_text = random_text(1, 12)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (20, long_text),
            (21, replace_random_words(long_text, 0, 900)),
            (22, long_text[:100_000]),
        ],
        *[(30, "Twice!"), (30, "Twice!"), (31, "twice"), (31, "same id, other text")],
        *[(None, "TWICE"), (None, "no id at all")],
        (40, threshold_text),
        *[(41, f"{threshold_text} two more"), (42, f"a b c {threshold_text}")],
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "class_id")
    expected = [(n, n if n > 1 else 0) for n in range(len(EDGE_CASE_TEXTS))]
    expected += [(20, 20), (21, 20), (22, 22), (30, 30), (30, 30), (31, 30), (31, 31)]
    expected += [(None, 30), (None, None), (40, 40), (41, 40), (42, 42)]
    assert Counter(
        row[:2] for row in near_duplicate_classes(docs).collect()
    ) == Counter(expected)

    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {class_id for _, class_id in expected}
    )
    assert [row.text for row in deduplicated if row.doc_id == 31] == [
        "same id, other text"
    ]
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []

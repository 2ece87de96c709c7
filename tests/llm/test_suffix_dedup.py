import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgelens.llm import queries
from lodgelens.llm.suffix_dedup import BUCKET_SUFFIXES, remove_repeats
from lodgelens.llm.suffix_runs import front_coded, merge_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    with_colliding_columns,
)


def brute_force_dedup(texts: list[str | None], min_length: int = 100) -> list[tuple]:
    """Return the size in bytes, removed spans and retained bytes for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained,
            )
        )
    return results


@given(
    st.lists(st.lists(st.text("\0aé", min_size=5, max_size=5), min_size=1), min_size=1)
)
def test_loser_tree_merge_returns_sorted_strings_and_lcp_array(runs):
    runs = [sorted(text.encode("latin-1") for text in run) for run in runs]
    encoded_runs = [
        front_coded(np.array(list(map(list, run)), np.uint8)) for run in runs
    ]
    strings, lcps = merge_runs(encoded_runs, 5)
    expected = sorted(string for run in runs for string in run)
    assert list(map(bytes, strings)) == expected
    assert list(lcps) == [
        len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


@pytest.mark.parametrize("length, bucket_suffixes", [(100, BUCKET_SUFFIXES), (30, 400)])
def test_removed_spans_match_brute_force(spark, length, bucket_suffixes):
    rng = random.Random(0)
    source = random_text(0, 300, "abcdé日\0")

    def sample_fragment() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * length)] + rng.choice(
            ["", "x", "yz"]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(12))) for _ in range(250)
    ]
    texts += [replace_random_words(source, n, n) for n in range(8)]
    texts += ["".join(rng.choices("ab", [30, 1], k=600)) for _ in range(10)]
    texts += ["q" * length, "r" * (length + 1), "s" * (length - 1), "s" * (length - 1)]
    actual = remove_repeats(
        make_documents(spark, enumerate(texts)), length, bucket_suffixes
    ).collect()
    assert [row[1:] for row in sorted(actual)] == brute_force_dedup(texts, length)


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_tables):
    docs = pq.read_table(sample_tables / "sf0.001/documents.parquet").sort_by("doc_id")
    expected = [
        (size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for size, spans, retained in brute_force_dedup(docs["text"].to_pylist())
    ]
    actual = queries.repeated_passages(spark, str(sample_tables / "sf0.001")).collect()
    assert [row[1:] for row in sorted(actual)] == expected


def test_edge_case_rows_and_colliding_columns(spark):
    repeated_text = random_text(1, 50) * 2
    long_text = random_text(2, 30_000)
    rows = [
        (-(2**63), repeated_text),
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text + long_text[5000:]),
    ]
    rows += [(50, random_text(3, 40)), (None, f"{random_text(3, 40)} last")]
    results = brute_force_dedup([text for _, text in rows])
    expected = [(doc_id, *result) for (doc_id, _), result in zip(rows, results)]
    docs = with_colliding_columns(
        make_documents(spark, rows + rows[:1] * 3), "place", "keys", "removed"
    )
    actual = remove_repeats(docs).collect()

    def by_id_and_size(row: tuple) -> str:
        return repr(row[:2])

    expected += expected[:1] * 3
    assert sorted(actual, key=by_id_and_size) == sorted(expected, key=by_id_and_size)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []

import random
import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from lodgelens.llm import queries
from lodgelens.llm.license_templates import PHRASES, TEMPLATES, Template
from lodgelens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_colliding_columns,
)


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_positions(text: str | None, templates=PHRASES) -> list[tuple[int, str]]:
    words = split_words(text)
    phrases = [(t.label, split_words(t.text)) for t in templates if t.is_phrase]
    starts = range(len(words))
    return sorted(
        (n, label)
        for label, phrase in phrases
        for n in starts
        if words[n : n + len(phrase)] == phrase
    )


def brute_force_notices(
    text: str, templates, threshold: float, block_words: int
) -> list[tuple]:
    bigrams = list(enumerate(pairwise(split_words(text))))
    matches = set()
    for template in (t for t in templates if not t.is_phrase):
        template_bigrams = set(pairwise(split_words(template.text)))
        for start in range(0, len(bigrams), block_words // 2):
            hits = {
                n: bigram
                for n, bigram in bigrams[start : start + block_words]
                if bigram in template_bigrams
            }
            if (
                coverage := len(set(hits.values())) / len(template_bigrams)
            ) >= threshold:
                matches.add((min(hits), max(hits) + 1, template.label, coverage))
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices("abcde", weights=[8, 4, 2, 1, 1], k=n_words))

    templates = [
        Template(f"t{n}", make_text(2 + n % 9), is_phrase=n % 4 == 1) for n in range(24)
    ]
    texts = [make_text(n) for n in range(120)]
    result = scan_licenses(
        make_documents(spark, enumerate(texts)), templates, threshold, 20
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        assert row.phrases == find_phrase_positions(texts[row.doc_id], templates)
        assert row.notices == brute_force_notices(
            texts[row.doc_id], templates, threshold, 20
        )


def test_detects_rewrapped_and_edited_but_not_scrambled_notices(spark):
    notice = max(
        (template.text for template in TEMPLATES if template.label == "mit"), key=len
    )
    reworded = notice.replace("person", "party").replace(", ", ",\n * ")
    scrambled = " ".join(sorted(notice.split()))
    rows = [
        (n, f"{random_text(n, n)} {reworded} {random_text(0, 50)}")
        for n in range(40, 140, 7)
    ]
    result = scan_licenses(make_documents(spark, [*rows, (0, scrambled)])).collect()
    assert all(row.labels == ["mit"] * bool(row.doc_id) for row in result)
    assert all(0.8 < row.score < 1 if row.doc_id else row.score == 0 for row in result)


def test_license_report_on_sample_data(spark, sample_tables):
    docs = pq.read_table(sample_tables / "sf0.01/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    result = queries.license_report(spark, str(sample_tables / "sf0.01")).collect()
    assert len(result) == len(texts)
    for row in result:
        text = texts[row.doc_id]
        starts, labels = [
            [match[n] for match in find_phrase_positions(text)] for n in (0, 1)
        ]
        assert (row.n_words, row.n_base) == (len(split_words(text)), len(starts))
        assert (row.first_word, row.last_word) == (
            min(starts or [None]),
            max(starts or [None]),
        )
        assert row.base_labels == ",".join(sorted(set(labels)))
        assert set(labels) <= set(row.labels.split(","))
        assert ("mit" in row.labels) == (
            "under the mit license" in " ".join(split_words(text))
        )


def test_edge_case_texts_and_colliding_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC_BY cc by CC\nBY",
        "écc by, cc byé, general publİc license",
    ]
    rows = [
        *enumerate(texts),
        *[(None, "cc by")] * 2,
        (0, "All rights reserved. " * 30_000),
    ]
    result = scan_licenses(
        with_colliding_columns(make_documents(spark, rows), "head", "word")
    ).collect()
    expected = [
        (doc_id, len(split_words(text)), find_phrase_positions(text))
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.phrases))) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(row.score == bool(row.phrases) for row in result)


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(make_documents(spark, []), [Template("short", "copyright")])

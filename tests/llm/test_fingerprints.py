import pytest
from pyspark.sql import functions as F

from lodgelens.llm import fingerprints
from lodgelens.llm.fingerprints import (
    containment,
    fingerprint_documents,
    jaccard,
    merge,
    sketch,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
    words_of,
)


def select_low_hashes(hashes, scale: int) -> list[int]:
    return sorted({min(hashes), *(value for value in hashes if value < 2**63 // scale)})


def test_sketch_keeps_all_shingle_hashes_below_threshold(spark):
    texts = [
        f"{random_text(n, 5 + n * n)}. Über, ÜBER! {random_text(n, 9)}"
        for n in range(20)
    ]
    tokenized = list(map(words_of, texts))
    shingles = [
        (n, *words[i : i + 5])
        for n, words in enumerate(tokenized)
        for i in range(len(words) - 4)
    ]
    shingle_hash = F.shiftrightunsigned(F.xxhash64(*"abcde"), 1)
    hashes_by_doc = spark.createDataFrame(shingles, ["doc_id", *"abcde"]).groupBy(
        "doc_id"
    )
    hashes_by_doc = dict(hashes_by_doc.agg(F.collect_set(shingle_hash)).collect())
    for row in fingerprint_documents(make_documents(spark, enumerate(texts))).collect():
        assert row.sketch == select_low_hashes(
            hashes_by_doc[row.doc_id], fingerprints.SCALE
        )


def test_estimates_containment_and_jaccard_for_short_and_long_texts(spark):
    passage = random_text(0, 1500)
    long_text = f"{random_text(1, 75_000)} {passage} {random_text(2, 73_500)}"
    df = spark.createDataFrame(
        [(passage, f"{passage} {random_text(3, 1500)}", long_text)]
    )
    subset, half_overlap, full = map(sketch, df.columns)
    estimates = (
        containment(subset, full),
        containment(half_overlap, full),
        jaccard(subset, full),
    )
    row = df.select(*estimates).first()
    assert tuple(row) == (
        1,
        pytest.approx(0.5, abs=0.08),
        pytest.approx(0.01, abs=0.003),
    )


def test_merged_and_downsampled_sketches_match_recomputed_sketches(spark):
    rows = [(random_text(n, n), random_text(n + 99, 3 * n)) for n in range(40)]
    df = spark.createDataFrame(rows, ["a", "b"])
    merged = [merge(sketch("a"), sketch("b"), scale) for scale in (8, 32)]
    result = df.select(sketch("a", 1), sketch("b", 1), *merged).collect()
    for left, right, scale_8, scale_32 in result:
        assert (scale_8, scale_32) == (
            select_low_hashes(left + right, 8),
            select_low_hashes(left + right, 32),
        )


def test_estimates_containment_in_corpus(spark):
    rows = [(n, random_text(n, 800), None, "s") for n in range(30)]
    corpus = fingerprint_documents(make_documents(spark, rows))
    probes = enumerate(
        [
            random_text(3, 400),
            f"{random_text(4, 800)} {random_text(77, 800)}",
            random_text(78, 300),
            "a",
        ]
    )
    probes = fingerprint_documents(make_documents(spark, probes))
    result = fingerprints.estimate_containment(
        probes, fingerprints.merge_sketches(corpus, ["source"])
    )
    estimates = [row.containment for row in sorted(result.collect())]
    assert estimates == [1, pytest.approx(0.5, abs=0.1), 0, None]


def test_edge_case_texts_and_colliding_columns(spark):
    docs = make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    docs = with_colliding_columns(docs, "sketch")
    sketched = fingerprint_documents(docs).withColumn(
        "own", containment("sketch", "sketch")
    )
    result = sketched.withColumn(
        "sketch", fingerprints.sketch_to_hex("sketch")
    ).collect()
    pairs = {(row.text or "", row.sketch) for row in result}
    assert (
        len(pairs)
        == len({sketch_hex for _, sketch_hex in pairs})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert [row.own for row in result] == [1] * 2 * len(EDGE_CASE_TEXTS)
    assert_colliding_columns_preserved(result)


def test_empty_input(spark):
    empty_df = fingerprint_documents(make_documents(spark, []))
    assert (
        fingerprints.estimate_containment(
            empty_df, fingerprints.merge_sketches(empty_df)
        ).collect()
        == []
    )

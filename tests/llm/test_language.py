import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgelens.llm import queries
from lodgelens.llm.language import LanguageModel
from lodgelens.llm.suffix_automaton import PhraseCounter, build_automaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)

ALPHABETS = {"one": "abcdef", "two": "defghé"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 60, ALPHABETS[lang]), lang)
        for n in range(40)
        for lang in ALPHABETS
    ]
    rows += [(90, "unlabelled", None), (91, None, "mute"), (92, "123", "mute")]
    return LanguageModel.fit(make_documents(spark, rows), sample_bytes=9000)


@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_automaton_counts_greedy_longest_matches(sample, text):
    n_phrases, start = 0, 0
    while start < len(text):
        ends = [
            end for end in range(start + 1, len(text) + 1) if text[start:end] in sample
        ]
        n_phrases, start = n_phrases + 1, max(ends, default=start + 1)
    column = np.array([*text.encode(), *[PhraseCounter.PADDING] * 3], np.uint8)[:, None]
    assert PhraseCounter(build_automaton(sample.encode())).count(column) == [n_phrases]


def test_held_out_accuracy(spark, sample_tables):
    docs = spark.read.parquet(str(sample_tables / "sf0.01/documents.parquet"))
    predictions = queries.language_predictions(spark, str(sample_tables / "sf0.01"))
    rows = predictions.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_held_out_rows_do_not_leak_into_training(spark):
    docs = make_documents(spark, [(n, random_text(n, 30), "one") for n in range(40)])
    held_out = F.expr(queries.HELD_OUT)
    corrupted = {
        name: F.when(held_out, "other").otherwise(docs[name])
        for name in ("text", "lang")
    }
    assert queries.fit_languages(docs.withColumns(corrupted)) == queries.fit_languages(
        docs
    )


def test_training_sample_size_is_bounded(model):
    assert set(model.samples) == set(ALPHABETS)
    assert all(2000 < len(sample) <= 3000 for sample in model.samples.values())


def test_prediction_uses_full_text(spark, model):
    text = (
        random_text(100, 20_000, ALPHABETS["one"])
        + " "
        + random_text(101, 400_000, ALPHABETS["two"]).upper()
    )
    assert (
        model.identify(make_documents(spark, [(0, text, "one")])).first().lang_pred
        == "two"
    )


def test_language_with_tiny_sample_does_not_dominate_predictions(spark, model):
    extended_model = LanguageModel({**model.samples, "rare": b"a"})
    text = random_text(100, 30, ALPHABETS["two"])
    assert (
        extended_model.identify(make_documents(spark, [(0, text)])).first().lang_pred
        == "two"
    )


def test_ties_break_alphabetically_with_zero_confidence(spark):
    tied_model = LanguageModel({"b": b"text", "a": b"text"})
    row = tied_model.identify(make_documents(spark, [(0, "text")])).first()
    assert (row.lang_pred, row.score) == ("a", 0)


def test_edge_case_texts_and_colliding_columns(spark, model):
    docs = make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    result = model.identify(with_colliding_columns(docs, "score")).collect()
    assert len(result) == 2 * len(EDGE_CASE_TEXTS) == 2 * len(set(result))
    assert {row.text for row in result if row.lang_pred == "und"} == set(
        EDGE_CASE_TEXTS[:5]
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in result)
    assert_colliding_columns_preserved(result)


def test_filter_drops_texts_without_letters_or_in_unknown_scripts(spark, model):
    rows = [
        (0, random_text(200, 9, ALPHABETS["one"])),
        (1, None),
        (2, "$$$ 42"),
        (3, "незнакомыйязык"),
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "score")
    assert model.keep_identified(docs).collect() == docs.filter("doc_id = 0").collect()


def test_empty_training_and_prediction_input(spark, model):
    empty_df = make_documents(spark, [])
    assert model.identify(empty_df).collect() == []
    row = (
        LanguageModel.fit(empty_df)
        .identify(make_documents(spark, [(0, "text")]))
        .first()
    )
    assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lodgelens.llm import queries
from lodgelens.storage.scratch import materialize_to_parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_colliding_columns_preserved,
    make_documents,
    replace_random_words,
    random_text,
    with_colliding_columns,
)

ALPHABETS = {"one": "abcdef", "two": "defghé"}
BANNERS = {lang: random_text(99, 15, letters) for lang, letters in ALPHABETS.items()}


def collect_texts_by_id(docs) -> dict:
    return {row.doc_id: row.text for row in docs.collect()}


def test_each_stage_processes_previous_stage_output(spark):
    langs = {n: ["one", "two"][n % 2] for n in range(60)}
    bodies = {
        n: random_text(n, 20_000 if n == 7 else 80, ALPHABETS[lang])
        for n, lang in langs.items()
    }
    rows = [
        (n, f"{BANNERS[langs[n]]}\n{bodies[n]}", langs[n], f"site {min(n, 24)}")
        for n in bodies
    ]
    rows += [(70, None, "one"), (71, ""), (72, "$$$ 1", "two"), (73, "незнакомыйязык")]
    rows += [
        (80, BANNERS["one"]),
        (81, bodies[2]),
        (82, replace_random_words(bodies[3], 0, 1)),
    ]
    rows += [rows[4], (None, bodies[5])]
    docs = with_colliding_columns(
        make_documents(spark, rows), "score", "copy", "n_lines", "ids"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_to_parquet(stage(spark, results[-1], "")))
    _, identified_df, cleaned_df, deduplicated_df, mixed_df, encoded_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    assert set(collect_texts_by_id(identified_df)) == {*bodies, 80, 81, 82, None}
    assert set(collect_texts_by_id(cleaned_df)) == {*bodies, 81, 82, None}
    assert (collect_texts_by_id(deduplicated_df), deduplicated_df.count()) == (
        bodies,
        len(bodies),
    )
    assert_colliding_columns_preserved(sampled := mixed_df.collect())
    assert all(
        (row.text, row.n_chars) == (bodies[row.doc_id], len(row.text))
        for row in sampled
    )
    assert len({row.doc_id for row in sampled}) < min(len(sampled), len(bodies))

    reference_tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path()))
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text).ids) for row in sampled
    )
    assert sorted((row.doc_id, row.ids) for row in encoded_df.collect()) == expected


@pytest.mark.parametrize("count", [0, 30])
def test_pipeline_runs_end_to_end(spark, tmp_path, count):
    rows = [
        {"doc_id": n, "text": random_text(n, 30), "lang": "one"} for n in range(count)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(DOCUMENT_SCHEMA)),
        tmp_path / "documents.parquet",
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(encoded) == pytest.approx(count, rel=0.5)
    assert all(row.n_tokens == len(row.ids) >= 30 for row in encoded)

import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgelens.llm import bpe, queries
from lodgelens.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 ́Σİ'1.,aAÉß😀",
    *["  ", "'s", "'LL", "the", "aaaa", "</w>"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WORD_ENDS, BYTES])
def ours_and_theirs(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text(encoding="utf-8")
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(ours_and_theirs, texts):
    vocabulary, reference = ours_and_theirs
    encoder = bpe.Encoder(vocabulary)
    for batch in (texts[::2], texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        ids = pa.concat_arrays(encoder.encode(pa.array(batch)))
        assert ids.to_pylist() == expected
        decoded = reference.decode_batch(expected, skip_special_tokens=False)
        assert vocabulary.decode(ids).to_pylist() == decoded


def test_full_piece_cache_does_not_change_token_ids(ours_and_theirs, monkeypatch):
    monkeypatch.setattr(bpe, "_KNOWN_PIECES", 20)
    vocabulary, reference = ours_and_theirs
    encoder = bpe.Encoder(vocabulary)
    for text in (random_text(0, 50), random_text(1, 50), random_text(0, 80)):
        assert next(encoder.encode(pa.array([text]))).to_pylist() == [
            reference.encode(text).ids
        ]


def test_token_digests_match_reference_on_sample_data(spark, sample_tables):
    reference = Tokenizer.from_file(str(get_tokenizer_path(WORD_ENDS)))
    docs = pq.read_table(sample_tables / "sf0.001/documents.parquet").to_pydict()
    expected = {}
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[doc_id] = (
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )
    result = queries.token_digests(spark, str(sample_tables / "sf0.001")).collect()
    assert {row.doc_id: row[1:] for row in result} == expected


def test_round_trip_preserves_edge_case_texts_and_colliding_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "=" * 300_001,
        random_text(0, 500) * 400,
    ]
    docs = with_colliding_columns(
        make_documents(spark, [(None, text) for text in texts]), "ids"
    )
    result = bpe.decode(
        bpe.encode(docs, get_tokenizer_path(BYTES)), get_tokenizer_path(BYTES)
    ).collect()
    assert len(result) == len(texts)
    assert all(row.decoded == (row.text or "") for row in result)
    assert_colliding_columns_preserved(result)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    rows = [(0, [64, None, -5, 10**6, 2**40, 65]), (1, None), (2, [127])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    result = bpe.decode(encoded, get_tokenizer_path(BYTES)).orderBy("doc_id").collect()
    assert [row.decoded for row in result] == ["ab", "", "�"]


def test_empty_input(spark):
    encoded = bpe.encode(make_documents(spark, []), get_tokenizer_path(WORD_ENDS))
    assert bpe.decode(encoded, get_tokenizer_path(WORD_ENDS)).collect() == []


def test_rejects_unsupported_tokenizer_files():
    spec = json.loads(get_tokenizer_path(BYTES).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="plain BPE"):
        Vocabulary(json.dumps({**spec, "model": {**spec["model"], "dropout": 0.1}}))
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="before the merges"):
        Vocabulary(json.dumps(spec))

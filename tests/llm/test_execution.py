"""Tests for operator execution: Python UDF usage, shuffles and task retries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgelens.llm import bpe, queries
from lodgelens.llm.fingerprints import fingerprint_documents
from lodgelens.llm.language import LanguageModel
from lodgelens.llm.licenses import scan_licenses
from lodgelens.llm.line_dedup import remove_boilerplate
from lodgelens.llm.mixing import mix_sources
from lodgelens.llm.near_dedup import near_duplicate_classes
from lodgelens.llm.search import SearchIndex
from lodgelens.llm.suffix_dedup import remove_repeats
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    physical_plan,
    random_text,
)
from tests.test_task_failures import fail_first_task_attempt


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        f"All rights reserved\n{replace_random_words(random_text(n % 7, 120), n, 1)}"
        for n in range(24)
    ]
    return materialize_to_parquet(
        make_documents(
            spark, [(n, text, "one", str(n)) for n, text in enumerate(texts)]
        )
    )


@pytest.mark.parametrize(
    "operator", [scan_licenses, remove_boilerplate, fingerprint_documents]
)
def test_native_operators_use_no_python_udfs_in_any_step(docs, monkeypatch, operator):
    step_dfs, write = [], ScratchSpace.write
    monkeypatch.setattr(
        ScratchSpace, "write", lambda self, df: step_dfs.append(df) or write(self, df)
    )
    step_dfs.append(operator(docs))
    plans = "".join(map(physical_plan, step_dfs))
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )


def test_language_id_and_encoding_run_udf_once_without_shuffle(docs):
    encoded = bpe.encode(docs, queries.get_tokenizer_path())
    decoded = bpe.decode(encoded, queries.get_tokenizer_path())
    identified = LanguageModel({"one": b"sample"}).keep_identified(docs)
    for df, udf_call in ((decoded, "token_ids("), (identified, "guess(")):
        assert physical_plan(df).count(udf_call) == 1
        assert "Exchange" not in physical_plan(df)


def test_task_retries_do_not_change_results(docs):
    def search(df):
        return SearchIndex.build(df).search(df)

    operators = [
        near_duplicate_classes,
        search,
        remove_repeats,
        remove_boilerplate,
        mix_sources,
    ]
    with ThreadPoolExecutor(len(operators)) as pool:
        baseline = pool.map(lambda operator: operator(docs).collect(), operators)
        retried = pool.map(
            lambda operator: operator(fail_first_task_attempt(docs)).collect(),
            operators,
        )
        for actual, expected in zip(retried, baseline):
            assert_same_rows(actual, expected)

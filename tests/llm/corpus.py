"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that the operators use internally, and names that need quoting.
COLLIDING_COLUMN_NAMES = (
    "carried_text row_key digest node component bucket numbers line site rate draw first last "
    "guess lines words tokens bytes count rank n k i a.b a`b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\r\n",
    "?!... 123",
    "x",
    "\x00\x00 nul \x00",
    "ΟΔΟΣ İstanbul ǅ K ß",
    "é é ́  \x1c\x85 ​",
    "日本語のテキスト。中文 😀👩‍👩‍👧",
    "a" * 3000,
    "ha " * 2000,
]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words. Texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    lowered = "".join(char.lower()[0] for char in text or "")
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", lowered)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows, padding short rows with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA, row)) for row in rows], pa.schema(DOCUMENT_SCHEMA)
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_colliding_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns with collision-prone names, each holding its own name as its value."""
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in [*COLLIDING_COLUMN_NAMES, *extra_names]),
    )


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

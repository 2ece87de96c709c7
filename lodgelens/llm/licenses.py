"""Licence notice detection with an exact set-similarity join. Uses only built-in Spark functions.

Tokens are word bigrams, so a notice still matches with changed words or line breaks, but the same
words scattered over a page do not. Texts are split into blocks with 50% overlap, and a block
matches a template if it contains enough of the template's tokens.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008), adapted to containment. With tokens ordered by
corpus frequency, a block can only match if it has one of the template's rarest tokens (prefix
filter), enough tokens in total (length filter), and enough tokens after the shared one (positional
filter). The filters produce no false negatives, and the remaining candidates are verified exactly.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.sql import literal
from lodgelens.llm.frames import ROW_KEY, TEXT, ascii_lower
from lodgelens.llm.license_templates import TEMPLATES, Template
from lodgelens.storage.scratch import materialize_to_parquet

THRESHOLD = 0.8
BLOCK_WORDS = 128

# Words are delimited by ASCII punctuation, spaces and control characters. Only A-Z are case-folded.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

Token = tuple[str, str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the ``doc_id`` and licence matches of each input row, including duplicate rows.

    ``n_words`` is the word count. ``phrases`` lists the zero-based start ``word`` and ``label`` of
    every phrase match. ``notices`` lists the ``first_word``, ``last_word``, ``label`` and
    ``containment`` of the other templates, wherever a block of ``block_words`` words contains at
    least a ``threshold`` fraction of their tokens. ``labels`` is the sorted union of the labels in
    both. ``score`` is the highest containment: 1 if a phrase matches, and 0 if nothing matches, as
    for a null or empty text.
    """
    spark = docs.sparkSession
    sequences = [_tokenize(template.text) for template in templates]
    if not 0 < threshold <= 1 or not all(
        0 < len(seq) <= block_words // 2 for seq in sequences
    ):
        raise ValueError(
            "need a threshold up to 1, and templates of two words up to half a block"
        )
    tokens = sorted({token for seq in sequences for token in seq})

    # The only scan of the texts. The output is small because only template tokens can match.
    positions = materialize_to_parquet(_find_token_positions(docs, tokens))
    hits = positions.filter("token IS NOT NULL")
    token_counts = Counter(dict(hits.groupBy("token").count().collect()))
    ids_by_frequency = sorted(range(len(tokens)), key=token_counts.__getitem__)
    rank_by_token = {
        tokens[token_id]: rank for rank, token_id in enumerate(ids_by_frequency)
    }

    rank_lookup = _broadcast_lookup(
        spark, list(enumerate(ids_by_frequency)), "rank int, token int"
    )
    blocks = _blocks(hits.join(rank_lookup, "token"), block_words // 2)
    rank_sequences = [[rank_by_token[token] for token in seq] for seq in sequences]
    matches = _match_templates(
        blocks, _build_prefix_index(spark, templates, rank_sequences, threshold)
    )
    doc_rows = positions.filter("word = 0").select("row_key", "doc_id", "n_words")
    return _build_report(doc_rows.join(_aggregate_matches(matches), "row_key", "left"))


def _tokenize(text: str) -> list[Token]:
    return list(pairwise(re.findall(_WORD, text.encode().lower().decode())))


def _broadcast_lookup(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a lookup table with a broadcast hint. Its size is bounded by the templates."""
    names = [column.split()[0] for column in schema.split(",")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    return F.broadcast(spark.createDataFrame(table, schema))


def _find_token_positions(docs: DataFrame, tokens: Sequence[Token]) -> DataFrame:
    """Return each ``word`` index where a template ``token`` starts, plus word 0 of every row."""
    spark = docs.sparkSession
    token_rows = [(token_id, *token) for token_id, token in enumerate(tokens)]
    token_lookup = _broadcast_lookup(
        spark, token_rows, "token int, head string, tail string"
    )
    heads = sorted({(head, True) for head, _ in tokens})
    heads = _broadcast_lookup(spark, heads, "head string, opens boolean")

    words_sql = f"regexp_extract_all({TEXT}, {literal(_WORD)}, 0) AS words"
    df = docs.selectExpr("doc_id", f"{ROW_KEY} AS row_key", words_sql)
    df = df.selectExpr("*", "posexplode_outer(words) AS (word, spelling)")
    df = df.withColumn("head", F.expr(ascii_lower("spelling"))).join(
        heads, "head", "left"
    )
    df = df.fillna({"word": 0}).filter("opens OR word = 0")
    df = df.withColumn("tail", F.expr(ascii_lower("get(words, word + 1)")))
    df = df.join(token_lookup, ["head", "tail"], "left").filter(
        "token IS NOT NULL OR word = 0"
    )
    return df.selectExpr(
        "row_key", "doc_id", "bigint(size(words)) AS n_words", "word", "token"
    )


def _blocks(hits: DataFrame, stride: int) -> DataFrame:
    """Return each block's ``hits`` in text order and its distinct ``tokens``, rarest first."""
    block_ids_sql = f"explode(sequence(greatest(word div {stride} - 1, 0), word div {stride})) AS block"
    blocks = hits.selectExpr("*", block_ids_sql).groupBy("row_key", "block")
    blocks = blocks.agg(
        F.sort_array(F.collect_set(F.struct("word", "rank"))).alias("hits")
    )
    return blocks.withColumn("tokens", F.expr("sort_array(array_distinct(hits.rank))"))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Template],
    rank_sequences: list[list[int]],
    threshold: float,
) -> DataFrame:
    """Index each template by enough of its rarest tokens that any match must contain one."""
    rows = []
    for template, sequence in zip(templates, rank_sequences):
        unique_ranks = sorted(set(sequence))
        min_containment = 1 if template.is_phrase else threshold
        min_overlap = next(
            n
            for n in range(len(unique_ranks) + 1)
            if n / len(unique_ranks) >= min_containment
        )
        for position, rank in enumerate(
            unique_ranks[: len(unique_ranks) - min_overlap + 1]
        ):
            rows.append(
                (
                    rank,
                    position,
                    template.label,
                    template.is_phrase,
                    sequence,
                    unique_ranks,
                    min_overlap,
                )
            )
    schema = """rank int, wanted_position int, label string, is_phrase boolean,
        wording array<int>, wanted array<int>, needed int"""
    return _broadcast_lookup(spark, rows, schema)


def _match_templates(blocks: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return one row per matching block and template, deduplicated on their rarest shared token."""
    probes = blocks.selectExpr("*", "posexplode(tokens) AS (position, rank)")
    length_filter = "size(tokens) >= needed"
    positional_filter = (
        "least(size(tokens) - position, size(wanted) - wanted_position) >= needed"
    )
    candidates = (
        probes.join(prefix_index, "rank")
        .filter(length_filter)
        .filter(positional_filter)
    )
    overlaps = candidates.withColumn("shared", F.array_intersect("wanted", "tokens"))
    return overlaps.filter("size(shared) >= needed AND rank = array_min(shared)")


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate block matches per document. Phrase tokens must also be consecutive and in order."""
    exact_match_sql = """forall(
        transform(wording, (token, step) -> struct(hit.word + step AS word, token AS rank)),
        expected -> array_contains(hits, expected))"""
    phrases_sql = f"transform(filter(hits, hit -> {exact_match_sql}), hit -> struct(hit.word, label))"
    positions_sql = "filter(hits, hit -> array_contains(shared, hit.rank)).word"
    notice_sql = f"""struct(array_min({positions_sql}) AS first_word, array_max({positions_sql}) + 1 AS last_word,
        label, size(shared) / size(wanted) AS containment)"""
    findings = matches.selectExpr(
        "row_key",
        f"explode_outer(if(is_phrase, {phrases_sql}, NULL)) AS phrase",
        f"if(is_phrase, NULL, {notice_sql}) AS notice",
    )
    return findings.groupBy("row_key").agg(
        F.sort_array(F.collect_set("phrase")).alias("phrases"),
        F.sort_array(F.collect_set("notice")).alias("notices"),
    )


def _build_report(df: DataFrame) -> DataFrame:
    df = df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("phrases", "notices")}
    )
    return df.selectExpr(
        "doc_id",
        "n_words",
        "phrases",
        "notices",
        "sort_array(array_union(phrases.label, notices.label)) AS labels",
        "if(size(phrases) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
    )

"""URL filtering with explicit allow and block rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalizes from labelled sites to unseen ones with similar names. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.frames import ascii_lower, indices, let, pack_columns, unpack_columns
from lodgelens.storage.scratch import ScratchSpace

MAX_LABELLED_ROWS = 100_000
BLOCK_THRESHOLD = 0.5

_NGRAM_LENGTHS = (3, 4, 5)
_NUM_FEATURES = 2**16
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs as allowed or blocked.

    ``model`` can be saved and loaded like any Spark model. Without one, only rules can block a URL.
    """

    model: PipelineModel | None = None

    @classmethod
    def fit(cls, labelled: DataFrame, max_labels: int = MAX_LABELLED_ROWS) -> UrlFilter:
        """Train on at most ``max_labels`` rows of ``url`` and the boolean label ``blocked``.

        Rows are sampled by hash after dropping duplicates and rows with a null in either column.
        Class weights balance the two labels. If either class is missing, no model can be trained
        and the returned filter applies only rules.
        """
        labelled = labelled.select("url", "blocked").dropna().distinct()
        sample = labelled.orderBy(F.xxhash64("url", "blocked")).limit(max_labels)
        with ScratchSpace(labelled.sparkSession) as scratch:
            sample = scratch.write(sample).coalesce(1)
            blocked_rate = sample.agg(F.avg(F.col("blocked").cast("int"))).first()[0]
            if blocked_rate in (None, 0, 1):
                return cls()
            train_df = _with_ngrams(sample).withColumns(
                {
                    "label": F.col("blocked").cast("double"),
                    "weight": F.when(F.col("blocked"), 1 - blocked_rate).otherwise(
                        blocked_rate
                    ),
                }
            )
            stages = [
                HashingTF(
                    inputCol="grams",
                    outputCol="hashed",
                    numFeatures=_NUM_FEATURES,
                    binary=True,
                ),
                Normalizer(inputCol="hashed", outputCol="features"),
                LogisticRegression(
                    weightCol="weight", regParam=1e-4, standardization=False, maxIter=30
                ),
            ]
            return cls(Pipeline(stages=stages).fit(train_df))

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        threshold: float = BLOCK_THRESHOLD,
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

        The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
        path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
        The longest matching rule applies, with ties going to the first. If none matches, ``rule``
        is null and the page is blocked if the predicted probability exceeds ``threshold``.
        """
        df = _with_ngrams(pack_columns(pages, "url")).withColumn(
            "fitting", _match_rule(rules)
        )
        if self.model:
            df = self.model.transform(df).withColumn(
                "score", vector_to_array("probability")[1]
            )
        else:
            df = df.withColumn("score", F.lit(0.0))
        return unpack_columns(
            df,
            host="host",
            path="path",
            rule="fitting.rule",
            verdict=f"coalesce(fitting.verdict, if(score > {threshold}, 'block', 'allow'))",
            block_score="score",
        )


def _with_ngrams(df: DataFrame) -> DataFrame:
    host, path = (
        f"coalesce(regexp_extract(url, '{_HOST_AND_PATH}', {n}), '')" for n in (1, 2)
    )
    df = df.withColumns({"host": F.expr(ascii_lower(host)), "path": F.expr(path)})
    return df.withColumn(
        "grams", F.expr(f"concat({_ngrams_sql('host')}, {_ngrams_sql('path')})")
    )


def _ngrams_sql(column: str) -> str:
    """Build SQL for a column's character n-grams, with boundary markers and a column name prefix."""
    ngram_exprs = [
        f"transform({indices(f'size(letters) - {n - 1}')}, "
        f"i -> concat_ws('', '{column}:', slice(letters, i + 1, {n})))"
        for n in _NGRAM_LENGTHS
    ]
    return let(
        "letters",
        f"split(concat('^', lower({column}), '$'), '')",
        " || ".join(ngram_exprs),
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        outcome = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        cases.append(
            F.when(host_matches & F.col("path").startswith(rule.path), outcome)
        )
    return F.coalesce(*cases, F.lit(None)).cast("struct<rule string, verdict string>")

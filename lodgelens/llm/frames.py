"""Shared DataFrame and SQL helpers for the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.sql import identifier
from lodgelens.operators.sizing import task_count
from lodgelens.storage.folder import Folder

TEXT = "coalesce(text, '')"
# Spark accepts invalid UTF-8, but Python cannot decode it.
VALID_TEXT = f"make_valid_utf8({TEXT})"

# Identifies rows even if doc_id is null or duplicated. Rows with equal doc_id and text share a key.
ROW_KEY = f"substring(unhex(sha2(concat_ws('', doc_id, ':', {TEXT}), 256)), 1, 16)"

_PASSTHROUGH_PREFIX = "carried_"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20
_SMALL_TABLE_BYTES = 24 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning across all cores if too small for Spark to split."""
    table = Folder(spark, str(data_dir)) / f"{name}.parquet"
    df = spark.read.parquet(table.path)
    return (
        df.repartition(task_count(spark)) if table.size() < _SMALL_TABLE_BYTES else df
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless one is already configured.

    Spark's default suits short rows. With long texts it uses hundreds of megabytes per task.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return df


def pack_columns(df: DataFrame, *exprs: str) -> DataFrame:
    """Prefix all existing columns to avoid name collisions, and add the SQL ``exprs``."""
    prefixed = (
        F.col(identifier(name)).alias(_PASSTHROUGH_PREFIX + name) for name in df.columns
    )
    return df.select(*prefixed, *map(F.expr, exprs))


def passthrough_column(name: str) -> Column:
    """Return a column prefixed by ``pack_columns``, given its original name."""
    return F.col(identifier(_PASSTHROUGH_PREFIX + name))


def unpack_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Restore the columns prefixed by ``pack_columns``; SQL ``exprs`` add or replace columns."""
    df = df.withColumns(
        {_PASSTHROUGH_PREFIX + name: F.expr(sql) for name, sql in exprs.items()}
    )
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    return df.select(*(passthrough_column(name).alias(name) for name in names))


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Spark would otherwise re-evaluate an expression inside a lambda for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def indices(count: str) -> str:
    """Build SQL for the array 0, 1, ... ``count`` - 1, empty unless ``count`` is positive."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases ASCII letters only."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    translated = f"translate({text}, '{letters}', '{letters.lower()}')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"

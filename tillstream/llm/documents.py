"""Column expressions and joins shared by the operators. None of them runs Python on an executor."""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.scratch import truncate_lineage

# Maximum number of row keys (two longs each) to broadcast: about 64 MB as a hash table.
MAX_BROADCAST_ROW_KEYS = 1_000_000
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a size is already configured.

    Spark's default is 64 MB, and the JVM and every Python worker keep a multiple of the batch size in memory.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, "8m")


def raw_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_text() -> Column:
    """Return `raw_text` with invalid UTF-8 sequences replaced, for code that decodes characters."""
    return F.make_valid_utf8(raw_text())


def text_key() -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64(raw_text())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether the document is in `fold`, one of `num_folds` deterministic splits. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of settings. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row` id and materialize `df` to shared storage, so that the ids are stable across retries."""
    return truncate_lineage(df.withColumn("row", F.monotonically_increasing_id()))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `docs` with a "semi" or "anti" join against `keys` on `doc_id` and `text_key`.

    Triggers a count of `keys`. Small key sets are broadcast to avoid shuffling text; otherwise both sides shuffle.
    """
    id_col = get_unused_column_name(docs, "named_id")
    key_col = get_unused_column_name(docs, "named_key")
    keys = truncate_lineage(
        keys.select(F.col("doc_id").alias(id_col), F.col("text_key").alias(key_col))
    )
    if keys.count() <= MAX_BROADCAST_ROW_KEYS:
        keys = F.broadcast(keys)
    return docs.join(
        keys,
        F.col("doc_id").eqNullSafe(F.col(id_col)) & (text_key() == F.col(key_col)),
        how,
    )

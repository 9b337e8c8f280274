"""Exact deduplication that keeps hot keys out of the shuffle, using only DataFrame operations.

A Misra-Gries summary finds candidate hot digests. These are counted exactly and their canonical rows are broadcast,
so their duplicates are resolved map-side. Every other digest accounts for at most `1 / (num_counters + 1)` of the
rows and goes through a regular shuffle. The summary only selects the execution path and never affects the results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.documents import (
    ascii_lower,
    raw_text,
    materialize_with_row_ids,
    get_unused_column_name,
)
from tillstream.scratch import truncate_lineage

MIN_COUNTERS, MAX_COUNTERS = 1_000, 500_000
_ROWS_PER_COUNTER, _MERGE_FAN_IN = 3, 64


def mark_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Group rows whose texts are identical after ASCII lowercasing, and mark each group's largest `doc_id` as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and the hex-encoded `text_sha256`.
    `num_counters` bounds the size of the summary and the broadcast; it defaults to four per shuffle partition.

    Null text is treated as empty, and texts are hashed in full. Exactly one row per group is `kept`, even with
    duplicate rows or ids. Null ids have the lowest priority. Other columns are ignored, and empty input returns
    no rows.
    """
    digests = _compute_digests(docs)
    hot_digests = F.broadcast(_aggregate_hot_digests(digests, num_counters))
    hot_rows = digests.join(hot_digests, "digest")

    window = Window.partitionBy("digest")
    cold_rows = digests.join(hot_digests, "digest", "anti")
    cold_rows = cold_rows.withColumns(
        {"winner": _winner().over(window), "group_size": F.count("*").over(window)}
    )
    return hot_rows.unionByName(cold_rows).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row = winner.row AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return the rows `mark_exact_duplicates` keeps, with all columns. Hot digests are filtered before the shuffle."""
    digest_col, winner_col, rank_col = (
        get_unused_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    hot_digests = (
        _aggregate_hot_digests(_compute_digests(docs), num_counters)
        .select("digest", "winner")
        .toDF(digest_col, winner_col)
    )
    candidates = docs.withColumn(digest_col, _hash_text()).join(
        F.broadcast(hot_digests), digest_col, "left"
    )
    candidates = candidates.where(
        F.isnull(winner_col) | F.col("doc_id").eqNullSafe(F.col(winner_col)["doc_id"])
    )
    window = Window.partitionBy(digest_col).orderBy(F.desc_nulls_last("doc_id"))
    return (
        candidates.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(digest_col, winner_col, rank_col)
    )


def misra_gries(df: DataFrame, column: str, num_counters: int) -> DataFrame:
    """Return up to `num_counters` values of `column`, including all in over `1 / (num_counters + 1)` of the rows.

    Each value's `weight` underestimates its count by at most that share of the rows. Small chunks of rows are
    summarized, then tree-merged as in Agarwal et al., "Mergeable Summaries" (2012): sum the counters, then subtract the
    largest one that does not fit from all of them. This bounds each step to a multiple of `num_counters` rows.
    """
    chunk_id = F.floor(
        F.monotonically_increasing_id() / (_ROWS_PER_COUNTER * num_counters)
    )
    summaries = df.select(chunk_id.alias("summary"), column, F.lit(1).alias("weight"))
    num_summaries = summaries.select("summary").distinct().count()
    weight_window = Window.partitionBy("summary").orderBy(F.desc("weight"))
    unbounded_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("weight", num_counters + 1).over(unbounded_window), F.lit(0)
    )
    while True:
        summaries = summaries.groupBy("summary", column).agg(
            F.sum("weight").alias("weight")
        )
        summaries = summaries.withColumn("weight", F.col("weight") - decrement).where(
            "weight > 0"
        )
        if num_summaries <= 1:
            return summaries.drop("summary")
        num_summaries = -(-num_summaries // _MERGE_FAN_IN)
        summaries = summaries.withColumn(
            "summary", F.pmod(F.xxhash64("summary"), F.lit(num_summaries))
        )


def _hash_text() -> Column:
    return F.unhex(F.sha2(ascii_lower(raw_text()), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Materialize a narrow table of ids and digests, so that the texts are read and hashed only once."""
    return materialize_with_row_ids(docs.select("doc_id", _hash_text().alias("digest")))


def _winner() -> Column:
    return F.max(F.struct("doc_id", "row"))


def _aggregate_hot_digests(digests: DataFrame, num_counters: int | None) -> DataFrame:
    """Return the canonical row (`winner`) and exact `group_size` for up to `num_counters` confirmed hot digests."""
    if num_counters is None:
        num_partitions = int(
            digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_counters = min(max(4 * num_partitions, MIN_COUNTERS), MAX_COUNTERS)
    if not 1 <= num_counters <= MAX_COUNTERS:
        raise ValueError(f"counters must lie between 1 and {MAX_COUNTERS}")
    candidates = digests.join(
        F.broadcast(misra_gries(digests, "digest", num_counters)), "digest", "semi"
    )
    digest_stats = candidates.groupBy("digest").agg(
        _winner().alias("winner"), F.count("*").alias("group_size")
    )
    return truncate_lineage(
        digest_stats.where(
            F.col("group_size") > max(digests.count() // (num_counters + 1), 1)
        )
    )

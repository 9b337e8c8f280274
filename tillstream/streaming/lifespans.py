"""A state store index of each payment's first and last commit time.

Payment ids are random, so looking up a batch's payments in a history table would require a full scan. The
commit bounds let a job prune the read to the hours that can contain them. State is two timestamps per payment,
regardless of how many changes it has.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.storage.table import BatchId
from tillstream.streaming.runner import start_stateful_foreach_batch


def foreach_batch_with_commit_bounds(
    changes: DataFrame,
    batch_handler: Callable[[DataFrame, DataFrame, BatchId], None],
    checkpoint_path: str,
    backfilled: DataFrame | None = None,
) -> StreamingQuery:
    """Call `batch_handler` with each batch and the running `first_commit` and `last_commit` of each payment in it.

    The `backfilled` stream supplies the `transaction_id` and `committed_at` of rows stored before the first change.
    """
    commit_times = changes.selectExpr(
        "transaction_id", "committed_at", "true AS has_changed"
    )
    if backfilled is not None:
        commit_times = commit_times.union(
            backfilled.selectExpr("transaction_id", "committed_at", "false")
        )
    bound_exprs = F.min("committed_at").alias("first_commit"), F.max(
        "committed_at"
    ).alias("last_commit")
    commit_bounds = commit_times.groupBy("transaction_id").agg(
        *bound_exprs, F.max("has_changed").alias("has_changed")
    )
    commit_bounds = (
        commit_bounds if backfilled is None else commit_bounds.where("has_changed")
    ).drop("has_changed")

    def split_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_changes = batch_df.where("first_commit IS NULL").select(*changes.columns)
        batch_handler(
            batch_changes,
            batch_df.where("first_commit IS NOT NULL").select(*commit_bounds.columns),
            batch_id,
        )

    return start_stateful_foreach_batch(
        changes.unionByName(commit_bounds, allowMissingColumns=True),
        split_batch,
        checkpoint_path,
    )

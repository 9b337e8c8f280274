"""Table maintenance operations that each rewrite only the affected partitions in a single commit."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.changes import build_image_select_exprs, get_latest_changes
from tillstream.schemas import SourceTable
from tillstream.scratch import truncate_lineage
from tillstream.storage.table import Table


def get_affected_partitions(table: Table, df: DataFrame) -> set[int | None]:
    """Return the partitions of `table` that the rows of `df` belong to."""
    return {
        row[0]
        for row in df.select(table.layout.partition_of_row()).distinct().collect()
    }


def delete_expired_rows(
    table: Table, is_expired: Column, cutoff: datetime | None = None
) -> None:
    """Delete the rows matching the predicate `is_expired`, which must never be null.

    If it compares the table's partitioning timestamp with a `cutoff`, pass that too. Only the partition containing
    the cutoff is then scanned: earlier partitions are dropped entirely and later ones are kept.
    """
    expired_partitions, partitions_to_scan = set(), table.partitions()
    if cutoff:
        ((cutoff_partition,),) = (
            table.spark.sql("VALUES 0")
            .select(table.layout.partitioning.number(F.lit(cutoff)))
            .collect()
        )
        expired_partitions, partitions_to_scan = {
            p for p in partitions_to_scan - {None} if p < cutoff_partition
        }, partitions_to_scan & {cutoff_partition}
    affected_partitions = get_affected_partitions(
        table, table.read(partitions_to_scan).where(is_expired)
    )
    if expired_partitions or affected_partitions:
        table.replace(
            table.read(affected_partitions).where(~is_expired),
            expired_partitions | affected_partitions,
        )
        table.purge()


def merge_changes(table: Table, changes_df: DataFrame, source: SourceTable) -> None:
    """Merge the latest change per key into a replica of `source` that has the extra column `last_seq`.

    The merge is idempotent: changes already applied are skipped, so a rerun writes nothing. Deletes leave no
    tombstone, so `changes_df` must not contain an old insert without the delete that followed it.
    """
    key = source.key
    target_df = table.read(matching=changes_df.select(key)).withColumn(
        "stored_in", table.layout.partition_of_row()
    )
    joined_df = get_latest_changes(changes_df, key).join(
        target_df.selectExpr(key, "last_seq", "stored_in", "true AS is_stored"),
        key,
        "left",
    )
    pending_df = truncate_lineage(
        joined_df.where(
            "if(is_stored, last_seq IS NULL OR seq > last_seq, after IS NOT NULL)"
        )
    )
    upserts_df = pending_df.where("after IS NOT NULL").selectExpr(
        key, *build_image_select_exprs(source), "seq AS last_seq"
    )
    partitions_df = (
        pending_df.where("is_stored")
        .select("stored_in")
        .union(upserts_df.select(table.layout.partition_of_row()))
    )
    affected_partitions = {row[0] for row in partitions_df.distinct().collect()}
    if affected_partitions:
        unchanged_df = (
            table.read(affected_partitions)
            .join(pending_df.select(key), key, "left_anti")
            .select(*upserts_df.columns)
        )
        table.replace(unchanged_df.unionByName(upserts_df), affected_partitions)

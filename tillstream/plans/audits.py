"""Audit jobs that detect key violations, missing change events and mismatches between pipeline stages."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payments import TOTAL_TYPE, total
from tillstream.functions.times import MINUTE, floor_timestamp
from tillstream.operators.changes import (
    filter_committed_since,
    build_image_select_exprs,
    get_latest_changes,
)
from tillstream.operators.constraints import check_constraints
from tillstream.operators.joins import join_null_safe
from tillstream.operators.messages import (
    WINDOW_MERGE_RULE,
    REVENUE_FEED,
    decode_messages,
    get_latest_revenue,
    get_latest_transactions,
    filter_upserts,
)
from tillstream.operators.revenue import WINDOW_KEY
from tillstream.operators.timeline import Timeline, last_before
from tillstream.operators.versions import get_latest_records
from tillstream.plans.dates import SNAPSHOT_TIME, LOG_START
from tillstream.schemas import CUSTOMERS, MERCHANTS, TRANSACTIONS, SourceTable
from tillstream.sources.files import read_table

COUNTED_TABLES = (
    "customers",
    "merchants",
    "source_transactions",
    "transaction_changes",
    "enriched_messages",
    "revenue_messages",
    "dead_letters",
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each pipeline stage without reading any columns."""
    counts = (
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in COUNTED_TABLES
    )
    return reduce(DataFrame.union, counts)


def audit_constraints(
    spark: SparkSession, data_dir: str, copied_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the key violations that would result from appending subsequent CDC inserts to the snapshot as is."""

    def read_snapshot_with_inserts(source: SourceTable, *columns: str) -> DataFrame:
        inserts = filter_committed_since(
            read_table(spark, data_dir, source.log), copied_at
        ).where("op = 'c'")
        return (
            read_table(spark, data_dir, source.copy)
            .select(*columns)
            .union(inserts.select("after.*").select(*columns))
        )

    return check_constraints(
        read_snapshot_with_inserts(
            TRANSACTIONS, "transaction_id", "customer_id", "merchant_id"
        ),
        read_snapshot_with_inserts(CUSTOMERS, "customer_id", "email"),
        read_snapshot_with_inserts(MERCHANTS, "merchant_id"),
    )


def reconcile_source_with_log(
    spark: SparkSession,
    data_dir: str,
    log_start: datetime = LOG_START,
    copied_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the payments and columns that differ between the snapshot and the change log as of `copied_at`."""
    compare_cols = [name for name in TRANSACTIONS.types if name != TRANSACTIONS.key]
    changes = read_table(spark, data_dir, "transaction_changes").where(
        F.col("committed_at") < copied_at
    )
    log_df = get_latest_changes(changes, "transaction_id").selectExpr(
        "transaction_id",
        "seq AS last_seq",
        f"nvl2(after, struct({', '.join(build_image_select_exprs(TRANSACTIONS))}), NULL) AS logged",
    )
    snapshot_df = read_table(spark, data_dir, "source_transactions").select(
        "transaction_id",
        F.struct(*compare_cols).alias("copied"),
        (F.col("transaction_time") >= log_start).alias("is_recent"),
    )
    finding_expr = """
        CASE WHEN last_seq IS NULL THEN if(is_recent, 'missing_in_log', NULL)
             WHEN copied <=> logged THEN NULL
             WHEN copied IS NULL THEN 'missing_in_source'
             WHEN logged IS NULL THEN 'deleted_in_log'
             ELSE 'different' END AS finding"""
    diff_exprs = ", ".join(
        f"if(copied.{name} <=> logged.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        snapshot_df.join(log_df, "transaction_id", "full")
        .selectExpr("*", finding_expr)
        .where("finding IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "finding",
            "last_seq",
            f"if(finding = 'different', concat_ws(',', {diff_exprs}), NULL) AS differing_columns",
        )
    )


def broken_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose before-image differs from the payment's previous after-image, and classify each gap."""
    changes = read_table(spark, data_dir, "transaction_changes").select(
        "seq", "transaction_id", "before", "after"
    )
    timeline = (
        Timeline.of(changes, ["transaction_id"], ["seq"])
        .distinct()
        .scan(previous=last_before("struct(seq, after)"))
    )
    return timeline.rows.where("NOT before <=> previous.after").selectExpr(
        "seq",
        "transaction_id",
        "previous.seq AS previous_seq",
        """CASE WHEN previous IS NULL THEN 'no_start' WHEN previous.after IS NULL THEN 'missing_insert'
                WHEN before IS NULL THEN 'missing_delete' ELSE 'missing_update' END AS finding""",
    )


def reconcile_served_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute merchant windows where served payment totals don't match the served revenue."""
    payments = (
        get_latest_transactions(
            read_table(spark, data_dir, "enriched_messages"), "merchant_id", "amount"
        )
        .groupBy(
            floor_timestamp("transaction_time", MINUTE).alias("window_start"),
            "merchant_id",
        )
        .agg(
            F.count("*").alias("payment_count"), total("amount").alias("payment_amount")
        )
    )
    windows = get_latest_revenue(
        read_table(spark, data_dir, "revenue_messages"),
        "transaction_count",
        "total_revenue",
    )
    windows = windows.selectExpr(
        *WINDOW_KEY,
        "transaction_count AS served_count",
        "total_revenue AS served_amount",
    )
    return (
        join_null_safe(payments, windows, WINDOW_KEY, "full")
        .where(
            "NOT (payment_count <=> served_count AND payment_amount <=> served_amount)"
        )
        .selectExpr(
            *WINDOW_KEY,
            """CASE WHEN served_count IS NULL THEN 'no_window' WHEN payment_count IS NULL THEN 'no_payments'
                    ELSE 'different' END AS finding""",
            "payment_count",
            "payment_amount",
            "served_count",
            "served_amount",
        )
    )


def renamed_merchant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows emitted under multiple merchant names or categories, and the revenue lost by serving only one."""
    windows = filter_upserts(
        decode_messages(read_table(spark, data_dir, "revenue_messages"), REVENUE_FEED)
    )
    variants = get_latest_records(
        windows,
        [*WINDOW_KEY, "merchant_name", "merchant_category"],
        WINDOW_MERGE_RULE.order,
    )
    window_totals = variants.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("variant_count"),
        total("total_revenue").alias("full_revenue"),
        F.try_sum("transaction_count").alias("full_count"),
        F.max_by(
            F.struct("merchant_name", "total_revenue"),
            F.struct(*WINDOW_MERGE_RULE.order),
        ).alias("served"),
    )
    return window_totals.where("variant_count > 1").selectExpr(
        *window_totals.columns[:-1],
        "served.merchant_name AS served_name",
        "served.total_revenue AS served_revenue",
        f"CAST(full_revenue - served.total_revenue AS {TOTAL_TYPE}) AS lost_revenue",
    )

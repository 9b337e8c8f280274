"""Jobs that load, backfill and repair the serving tables."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payments import total
from tillstream.functions.times import MINUTE, floor_timestamp
from tillstream.operators.avro import ENRICHED_SCHEMA_ID
from tillstream.operators.changes import filter_committed_since
from tillstream.operators.enrich import (
    ENRICHED_COLUMNS,
    enrich_payments,
    preview_enriched_payments,
    apply_dimension_changes,
    filter_valid_transactions,
    with_latest_dimension_changes,
)
from tillstream.operators.joins import join_null_safe
from tillstream.operators.messages import (
    MESSAGE_ORDER,
    PAYMENT_FEED,
    REVENUE_FEED,
    avro_payment_feed,
    decode_messages,
    filter_upserts,
)
from tillstream.operators.revenue import (
    WINDOW_KEY,
    is_window_closed,
    merchant_revenue,
    to_revenue_changes,
    to_signed_deltas,
    with_event_clock,
)
from tillstream.operators.versions import LastWriteWins
from tillstream.plans.dates import SNAPSHOT_TIME
from tillstream.schemas import ENRICHED_PAYMENT_SCHEMA, MERCHANTS
from tillstream.scratch import cached
from tillstream.sources.database import Database
from tillstream.sources.files import (
    make_file_lookup,
    read_dimension_logs,
    read_dimensions,
    read_table,
    stream_table,
)
from tillstream.storage.layout import KeyedLayout, Layout, by_month
from tillstream.storage.table import INITIAL_LOAD
from tillstream.storage.workspace import Workspace
from tillstream.streaming.bookkeeping import LEDGER, LedgerProcessor
from tillstream.streaming.enrichment import ENRICHED_UPSERTS
from tillstream.streaming.live import LiveStores
from tillstream.streaming.revenue import (
    ENRICHED_TOTALS,
    REVENUE_MINUTES,
    RUNNING_TOTALS,
)
from tillstream.streaming.runner import append_available_rows, await_queries
from tillstream.streaming.serving import (
    DEAD_LETTERS,
    INGESTION_METADATA_SCHEMA,
    SERVED_PAYMENTS,
    SERVED_REVENUE,
    start_serving_ingestion,
)

ENRICHED_PAYMENTS = Layout(
    ENRICHED_PAYMENT_SCHEMA, by_month("transaction_time"), sort_by=("transaction_id",)
)
REFRESHED_PAYMENTS = KeyedLayout(
    f"{ENRICHED_PAYMENT_SCHEMA}, revision BIGINT",
    by_month("transaction_time"),
    sort_by=("transaction_id",),
    rule=LastWriteWins(("transaction_id",), ("revision",)),
)
LAST_REFRESH = Layout(
    f"{ENRICHED_PAYMENT_SCHEMA}, customer_changed BOOLEAN, merchant_changed BOOLEAN"
)
APPENDED_PAYMENTS = replace(
    SERVED_PAYMENTS,
    columns=f"{ENRICHED_PAYMENT_SCHEMA}, {INGESTION_METADATA_SCHEMA}",
    rule=LastWriteWins(("transaction_id",), ("transaction_time", *MESSAGE_ORDER)),
)
LAST_REPAIR = Layout(
    "window_start TIMESTAMP, merchant_id BIGINT, late_images BIGINT, on_time_count BIGINT, "
    "on_time_revenue DECIMAL(25,2), repaired_count BIGINT, repaired_revenue DECIMAL(25,2)"
)


def serve_enriched_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the enriched topic into its month-partitioned serving table and return the latest row per payment."""
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("served_payments", SERVED_PAYMENTS)
    dead_letters = workspace.table("served_payments_dead_letters", DEAD_LETTERS)
    messages = stream_table(spark, data_dir, "enriched_messages")
    await_queries(
        start_serving_ingestion(
            messages,
            PAYMENT_FEED,
            table,
            dead_letters,
            workspace.progress("served_payments"),
        )
    )
    return table.current().drop(*MESSAGE_ORDER)


def serve_avro_upserts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the enriched Avro topic into a month-partitioned serving table, accepting any registered writer schema."""
    workspace = Workspace(spark, work_dir).inside("avro_serving")
    stores = LiveStores.of(workspace)
    feed = avro_payment_feed(
        ENRICHED_SCHEMA_ID, required=("amount", "transaction_time")
    )
    messages = stream_table(spark, data_dir, "avro_enriched_messages")
    progress = workspace.progress("served_payments")
    read_registry = partial(read_table, spark, data_dir, "output_schemas")
    await_queries(
        start_serving_ingestion(
            messages,
            feed,
            stores.payments,
            stores.dead_letters,
            progress,
            read_registry,
        )
    )
    return stores.payments.current().drop(*MESSAGE_ORDER)


def served_payments_of_month(
    spark: SparkSession, work_dir: str, month: int
) -> DataFrame:
    """Read payments for one `month` (e.g. 202401) from the serving table in `work_dir`, pruning other partitions."""
    return (
        LiveStores.of(Workspace(spark, work_dir))
        .payments.current_in([month])
        .drop(*MESSAGE_ORDER)
    )


def serve_merchant_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the revenue topic into its month-partitioned serving table; return the latest row per merchant window."""
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("served_revenue", SERVED_REVENUE)
    dead_letters = workspace.table("served_revenue_dead_letters", DEAD_LETTERS)
    messages = stream_table(spark, data_dir, "revenue_messages")
    await_queries(
        start_serving_ingestion(
            messages,
            REVENUE_FEED,
            table,
            dead_letters,
            workspace.progress("served_revenue"),
        )
    )
    return table.current().drop(*MESSAGE_ORDER)


def _read_enriched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = filter_valid_transactions(
        read_table(spark, data_dir, "source_transactions")
    )
    return enrich_payments(payments, *read_dimensions(spark, data_dir))


def backfill_enriched_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the enriched payments from the source tables, overwriting all monthly partitions."""
    table = Workspace(spark, work_dir).table("backfilled_payments", ENRICHED_PAYMENTS)
    table.replace(_read_enriched_payments(spark, data_dir))
    return table.read()


def backfill_merchant_revenue(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Rebuild all partitions of per-minute revenue from the source tables, so late-arriving data is included.

    With a JDBC `url`, merchant attributes come from the live database instead of the snapshot.
    """
    if url:
        merchants = Database.with_login_from_environment(spark, url).read_dimension(
            MERCHANTS
        )
    else:
        merchants = read_table(spark, data_dir, "merchants")
    table = Workspace(spark, work_dir).table("backfilled_revenue", REVENUE_MINUTES)
    table.replace(
        merchant_revenue(read_table(spark, data_dir, "source_transactions"), merchants)
    )
    return table.read().drop("month_key")


def backfill_then_follow_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    copied_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Backfill the payment and revenue tables once from the source snapshot, then update them from the CDC stream.

    Returns each merchant window in the revenue table alongside the totals aggregated from the payment table.
    """
    workspace = Workspace(spark, work_dir).inside("followed")
    payments = workspace.keyed_table("payments", ENRICHED_UPSERTS)
    revenue = workspace.keyed_table("revenue", ENRICHED_TOTALS)
    processor = LedgerProcessor(
        workspace.keyed_table("ledger", LEDGER),
        revenue,
        make_file_lookup(spark, data_dir),
        payments.upsert,
    )
    snapshot = filter_valid_transactions(
        read_table(spark, data_dir, "source_transactions"), "transaction_time"
    )
    processor.backfill(snapshot, *read_dimensions(spark, data_dir))

    snapshot = filter_valid_transactions(
        stream_table(spark, data_dir, "source_transactions", at_once=True),
        "transaction_time",
    )
    changes = filter_committed_since(
        stream_table(spark, data_dir, "transaction_changes"), copied_at
    )
    await_queries(processor.start(changes, workspace.progress("changes"), snapshot))

    served_payments = payments.current(
        columns=["transaction_time", "merchant_id", "amount", "seq"]
    )
    payment_totals = served_payments.groupBy(
        floor_timestamp("transaction_time", MINUTE).alias("window_start"), "merchant_id"
    ).agg(
        F.count("*").alias("payment_count"),
        total("amount").alias("payment_amount"),
        F.count("seq").alias("streamed_count"),
    )
    revenue_windows = revenue.current(
        columns=[*WINDOW_KEY, "merchant_name", "transaction_count", "total_revenue"]
    )
    return join_null_safe(revenue_windows, payment_totals, WINDOW_KEY, "full")


def preview_enriched(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to `rows` arbitrary enriched payments as a quick preview, regardless of table size."""
    return preview_enriched_payments(
        read_table(spark, data_dir, "source_transactions"),
        *read_dimensions(spark, data_dir),
        rows,
    )


def compact_serving_months(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact each monthly partition of an append-only copy of the enriched topic to one version per payment.

    A payment whose timestamp moved to another month keeps a version in its old partition. The report counts
    these cross-partition duplicates as `stranded_rows`.
    """
    workspace = Workspace(spark, work_dir)
    upserts = filter_upserts(
        decode_messages(
            stream_table(spark, data_dir, "enriched_messages"), PAYMENT_FEED
        )
    )
    table = workspace.keyed_table("appended_payments", APPENDED_PAYMENTS)
    append_available_rows(upserts, table, workspace.progress("appended_payments"))
    stats_before = (
        table.read().groupBy("month_key").agg(F.count("*").alias("rows_before"))
    )
    table.compact()
    # After compaction a payment has at most one row per month, which bounds the window partition size.
    compacted = table.read().selectExpr(
        "month_key",
        "amount",
        "max(month_key) OVER (PARTITION BY transaction_id) AS last_month",
    )
    stats_after = compacted.groupBy("month_key").agg(
        F.count("*").alias("rows_after"),
        total("amount").alias("amount_after"),
        F.expr("count_if(month_key < last_month) AS stranded_rows"),
    )
    return stats_before.join(stats_after, "month_key")


def refresh_served_names(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    copied_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert and return only the stored payments whose customer or merchant attributes have changed."""
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("refreshed_payments", REFRESHED_PAYMENTS)
    table.upsert(_read_enriched_payments(spark, data_dir), INITIAL_LOAD)

    payments = with_latest_dimension_changes(
        table.read(), *read_dimension_logs(spark, data_dir), copied_at
    )
    # All versions of a payment share the same join keys, so filter on dimension changes before resolving versions.
    payments = apply_dimension_changes(
        table.layout.rule.resolve(
            payments.where("customer IS NOT NULL OR merchant IS NOT NULL")
        )
    )

    refreshed = workspace.table("last_refresh", LAST_REFRESH)
    refreshed.replace(payments.where("customer_changed OR merchant_changed"))
    table.upsert(refreshed.read().select(*ENRICHED_COLUMNS))
    return refreshed.read().select(
        "transaction_id",
        "customer_name",
        "customer_city",
        "merchant_name",
        "merchant_category",
        "customer_changed",
        "merchant_changed",
    )


def repair_late_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving changes to a table of on-time revenue windows and return the corrections.

    Each correction holds the window's full total rather than a delta, so applying it is idempotent.
    """
    deltas = to_signed_deltas(
        with_event_clock(
            to_revenue_changes(read_table(spark, data_dir, "transaction_changes"))
        ),
        "clock",
    )
    window_totals = (
        deltas.withColumn("is_late", is_window_closed())
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count_if("is_late").alias("late_images"),
            F.expr("sum(if(is_late, 0, transaction_count)) AS on_time_count"),
            total("if(is_late, NULL, total_revenue)").alias("on_time_revenue"),
            F.sum("transaction_count").alias("repaired_count"),
            total("total_revenue").alias("repaired_revenue"),
        )
    )
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("repaired_revenue", RUNNING_TOTALS)
    repairs = workspace.table("last_repair", LAST_REPAIR)
    with cached(window_totals) as cached_totals:
        table.upsert(
            _select_window_totals(cached_totals, "on_time").where("NOT is_deleted"),
            INITIAL_LOAD,
        )
        repairs.replace(cached_totals.where("late_images > 0").hint("rebalance"))
    table.upsert(_select_window_totals(repairs.read(), "repaired"))
    return repairs.read()


def _select_window_totals(minutes: DataFrame, kind: str) -> DataFrame:
    return minutes.selectExpr(
        *WINDOW_KEY,
        f"{kind}_revenue AS total_revenue",
        f"{kind}_count AS transaction_count",
        f"{kind}_count <= 0 AS is_deleted",
    )

"""Jobs that maintain replicas of the source tables or reconstruct their point-in-time state."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.changes import (
    filter_committed_since,
    build_image_select_exprs,
    deduplicate_changes,
)
from tillstream.operators.enrich import filter_valid_transactions
from tillstream.operators.settlement import settle_random_payments
from tillstream.operators.temporal import as_of_join, build_scd2_history
from tillstream.plans.dates import BACKTEST_TIME, SNAPSHOT_TIME, NOW
from tillstream.schemas import CUSTOMERS, MERCHANTS, TRANSACTIONS, SourceTable
from tillstream.sources.files import read_table
from tillstream.storage.layout import Layout, Partitioning, by_bucket, by_month
from tillstream.storage.maintenance import merge_changes
from tillstream.storage.table import INITIAL_LOAD
from tillstream.storage.workspace import Workspace

SETTLED_PAYMENTS = Layout(f"{TRANSACTIONS.columns}, settled BOOLEAN")
CUSTOMER_HISTORY = Layout(
    "customer_id BIGINT, version_number BIGINT, full_name STRING, email STRING, city STRING, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN"
)
# In normal traffic, 15 payments settle for every 65 created.
SETTLED_SHARE = Fraction(15, 65)


def _merge_into_snapshot(
    workspace: Workspace,
    data_dir: str,
    source: SourceTable,
    copied_at: datetime,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    spark = workspace.spark
    partitioning = partitioning or by_bucket(source.key)
    table = workspace.table(
        f"merged_{source.name}",
        Layout(f"{source.columns}, last_seq BIGINT", partitioning, (source.key,)),
    )
    table.append(
        read_table(spark, data_dir, source.copy).selectExpr(
            "*", "bigint(NULL) AS last_seq"
        ),
        INITIAL_LOAD,
    )
    merge_changes(
        table,
        filter_committed_since(read_table(spark, data_dir, source.log), copied_at),
        source,
    )
    return table.read()


def merge_transaction_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    copied_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Merge changes into a payments snapshot partitioned by month, rewriting only the affected partitions."""
    merged = _merge_into_snapshot(
        Workspace(spark, work_dir),
        data_dir,
        TRANSACTIONS,
        copied_at,
        by_month("transaction_time"),
    )
    return merged.drop("month_key")


def merge_dimension_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    copied_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Merge changes into the customer and merchant snapshots, and return their union."""
    workspace = Workspace(spark, work_dir)
    customers = _merge_into_snapshot(
        workspace, data_dir, CUSTOMERS, copied_at
    ).selectExpr(
        "'customers' AS table_name",
        "customer_id AS row_id",
        "full_name AS display_name",
        "email",
        "city",
        "created_at",
    )
    merchants = _merge_into_snapshot(
        workspace, data_dir, MERCHANTS, copied_at
    ).selectExpr(
        "'merchants' AS table_name",
        "merchant_id AS row_id",
        "merchant_name AS display_name",
        "category",
        "created_at",
    )
    dimensions = customers.unionByName(merchants, allowMissingColumns=True)
    return dimensions.select(
        "table_name",
        "row_id",
        "display_name",
        "email",
        "city",
        "category",
        "created_at",
    )


def settle_pending(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    share: Fraction = SETTLED_SHARE,
    now: datetime = NOW,
    seed: int = 0,
) -> DataFrame:
    """Settle a random `share` of pending payments, write all payments, and return those originally pending."""
    table = Workspace(spark, work_dir).table("settled_payments", SETTLED_PAYMENTS)
    table.replace(
        settle_random_payments(
            read_table(spark, data_dir, "source_transactions"), share, now, seed
        )
    )
    candidates = table.read().where("settled OR status = 'PENDING'")
    return candidates.select(
        "transaction_id",
        "amount",
        "transaction_time",
        "settled",
        "status",
        "updated_at",
    )


def transactions_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = BACKTEST_TIME
) -> DataFrame:
    """Reconstruct each payment's state and version count from the changes committed at or before `instant`."""
    changes = read_table(spark, data_dir, "transaction_changes").where(
        F.col("committed_at") <= instant
    )
    states = (
        deduplicate_changes(changes, "transaction_id", "after")
        .groupBy("transaction_id")
        .agg(
            F.max_by("after", "seq").alias("after"),
            F.max("seq").alias("seq"),
            F.count("*").alias("version_count"),
        )
    )
    return states.where("after IS NOT NULL").selectExpr(
        "transaction_id",
        *build_image_select_exprs(TRANSACTIONS),
        "seq",
        "version_count",
    )


def customer_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name, email and city, with a validity period per version."""
    table = Workspace(spark, work_dir).table("customer_history", CUSTOMER_HISTORY)
    table.replace(
        build_scd2_history(
            read_table(spark, data_dir, "customer_changes"),
            "customer_id",
            ["full_name", "email", "city"],
        )
    )
    return table.read()


def enrich_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid payments with customer and merchant attributes as of the transaction time.

    Payments that predate the change logs use the earliest known version.
    """
    payments = filter_valid_transactions(
        read_table(spark, data_dir, "source_transactions"), "transaction_time"
    )
    enriched = payments = payments.select(
        "transaction_id", "transaction_time", "customer_id", "merchant_id"
    )
    lookups = (
        (
            "customer",
            CUSTOMERS,
            "after.full_name AS customer_name, after.city AS customer_city",
        ),
        (
            "merchant",
            MERCHANTS,
            "after.merchant_name, after.category AS merchant_category",
        ),
    )
    for name, source, attribute_exprs in lookups:
        versions = read_table(spark, data_dir, source.log).selectExpr(
            "*", f"struct({attribute_exprs}, seq AS {name}_seq) AS version"
        )
        enriched = as_of_join(
            enriched,
            versions,
            source.key,
            "transaction_time",
            name,
            extend_first=True,
            like=payments,
        )
    return enriched.select(
        "transaction_id", "transaction_time", "customer.*", "merchant.*"
    )

"""Business reports on revenue, merchants and customers. Amounts are summed across currencies unless grouped by them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.payments import AMOUNT_TYPE, TOTAL_TYPE, is_valid, total
from tillstream.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    month_start,
    to_utc_date,
    to_utc_midnight,
)
from tillstream.operators.enrich import (
    enrich_customer,
    enrich_merchant,
    filter_valid_transactions,
)
from tillstream.operators.joins import join_null_safe
from tillstream.operators.messages import get_latest_revenue
from tillstream.operators.revenue import aggregate_daily_revenue
from tillstream.sources.files import read_dimensions, read_table
from tillstream.storage.layout import Layout, by_month
from tillstream.storage.workspace import Workspace

PAYER_SKETCHES = Layout(
    "merchant_id BIGINT, day_start TIMESTAMP, payment_count BIGINT, payers BINARY",
    by_month("day_start"),
    ("merchant_id",),
)
# A sketch has 2**13 registers: at most about 4 KB, with a standard error near 1.1%.
SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def revenue_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each merchant's served per-minute revenue by hour, day and month, with each period's peak minute."""
    windows = get_latest_revenue(
        read_table(spark, data_dir, "revenue_messages"),
        "total_revenue",
        "transaction_count",
    )
    period_starts = {
        "hour": floor_timestamp("window_start", HOUR),
        "day": floor_timestamp("window_start", DAY),
        "month": to_utc_midnight(month_start("window_start")),
    }
    return (
        windows.withColumns(period_starts)
        .unpivot(windows.columns, list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start", "merchant_id")
        .agg(
            F.count("*").alias("window_count"),
            total("total_revenue").alias("total_revenue"),
            F.try_sum("transaction_count").alias("transaction_count"),
            F.expr(
                "min_by(window_start, struct(-total_revenue, window_start)) AS peak_minute"
            ),
        )
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct paying customers by category, city and payment method, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the dimensions a subtotal omits: category (4), city (2), method (1).
    """
    customers, merchants = read_dimensions(spark, data_dir)
    customer_totals = (
        enrich_merchant(
            filter_valid_transactions(
                read_table(spark, data_dir, "source_transactions")
            ),
            merchants,
        )
        .groupBy("customer_id", "merchant_category", "payment_method")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    dimensions = ["merchant_category", "customer_city", "payment_method"]
    cube = (
        enrich_customer(customer_totals, customers)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("payments").alias("transaction_count"),
            total("amount").alias("revenue"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    return cube.select(
        "rolled_up", *dimensions, "transaction_count", "revenue", "customer_count"
    )


def top_merchants_daily(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` merchants by revenue per day and category, with their share of the category's revenue."""
    daily_revenue = aggregate_daily_revenue(
        read_table(spark, data_dir, "source_transactions")
    )
    daily_revenue = enrich_merchant(
        daily_revenue, read_table(spark, data_dir, "merchants")
    )
    group_keys = ["payment_date", "merchant_category"]
    # With the rank as the only window function, Spark keeps just each task's top N rows before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), "merchant_id"
    )
    top_merchants = daily_revenue.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= places)
    category_totals = daily_revenue.groupBy(*group_keys).agg(
        F.sum("revenue").alias("league_revenue")
    )
    return join_null_safe(top_merchants, category_totals, group_keys).selectExpr(
        *group_keys,
        "place",
        "merchant_id",
        "merchant_name",
        "revenue",
        "double(revenue) / double(league_revenue) AS share",
    )


def merchant_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's daily revenue with trailing 7-day, previous 7-day and month-to-date totals."""
    epoch_day = F.unix_date("payment_date")
    merchant_window = Window.partitionBy("merchant_id").orderBy(epoch_day)
    frames = {
        "last_7_days": merchant_window.rangeBetween(-6, 0),
        "previous_7_days": merchant_window.rangeBetween(-13, -7),
        "month_to_date": Window.partitionBy(
            "merchant_id", F.trunc("payment_date", "month")
        ).orderBy(epoch_day),
    }
    daily_revenue = aggregate_daily_revenue(
        read_table(spark, data_dir, "source_transactions")
    )
    return daily_revenue.withColumns(
        {
            name: F.zeroifnull(F.sum("revenue").over(frame)).cast(TOTAL_TYPE)
            for name, frame in frames.items()
        }
    )


def merchant_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts by outcome, revenue, refunds and success rate per merchant, month and currency."""
    payments = read_table(spark, data_dir, "source_transactions").withColumn(
        "is_valid", is_valid()
    )
    return payments.groupBy(
        "merchant_id", month_start("transaction_time").alias("month_start"), "currency"
    ).agg(
        F.expr("count_if(is_valid) AS success_count"),
        F.expr("count_if(status = 'FAILED') AS failed_count"),
        F.expr("count_if(status = 'PENDING') AS pending_count"),
        F.expr("count_if(status = 'REFUNDED') AS refunded_count"),
        F.expr(
            "count(*) - count_if(is_valid OR status IN ('FAILED', 'PENDING', 'REFUNDED')) AS invalid_count"
        ),
        total("if(is_valid, amount, NULL)").alias("revenue"),
        total("if(status = 'REFUNDED' AND amount > 0, amount, NULL)").alias(
            "refunded_amount"
        ),
        F.expr("count_if(is_valid) / count(*) AS success_rate"),
    )


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's payment and merchant counts, spend, first and last payment times and top category."""
    customers, merchants = read_dimensions(spark, data_dir)
    aggregations = [
        F.sum("payment_count").alias("payment_count"),
        total("total_spent").alias("total_spent"),
        F.sum("merchant_count").alias("merchant_count"),
        F.min("first_paid_at").alias("first_paid_at"),
        F.max("last_paid_at").alias("last_paid_at"),
    ]
    per_merchant = (
        filter_valid_transactions(
            read_table(spark, data_dir, "source_transactions"), "customer_id"
        )
        .groupBy("customer_id", "merchant_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount").alias("total_spent"),
            F.expr("nvl2(merchant_id, 1, 0) AS merchant_count"),
            F.min("transaction_time").alias("first_paid_at"),
            F.max("transaction_time").alias("last_paid_at"),
        )
    )
    per_category = (
        enrich_merchant(per_merchant, merchants)
        .groupBy("customer_id", "merchant_category")
        .agg(*aggregations)
    )
    sort_key = "nvl2(merchant_category, struct(-total_spent, merchant_category), NULL)"
    profiles = per_category.groupBy("customer_id").agg(
        *aggregations, F.expr(f"min_by(merchant_category, {sort_key}) AS top_category")
    )
    all_profiles = customers.select("customer_id").join(profiles, "customer_id", "left")
    return all_profiles.fillna(0, ["payment_count", "total_spent", "merchant_count"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly signup cohort that made a valid payment in each month since signup."""
    customers = read_table(spark, data_dir, "customers").where("created_at IS NOT NULL")
    customers = customers.select(
        "customer_id", month_start("created_at").alias("cohort_month")
    )
    cohort_sizes = customers.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        filter_valid_transactions(
            read_table(spark, data_dir, "source_transactions"), "transaction_time"
        )
        .groupBy("customer_id", month_start("transaction_time").alias("paid_month"))
        .agg(F.sum("amount").alias("amount"))
        .join(customers, "customer_id")
        .where("paid_month >= cohort_month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(paid_month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("amount").alias("revenue"))
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        "active_customers / cohort_size AS retention",
    )


def approx_distinct_payers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches per merchant and estimate daily, monthly and all-time distinct payers."""
    payments = read_table(spark, data_dir, "source_transactions")
    sketches = Workspace(spark, work_dir).table("payer_sketches", PAYER_SKETCHES)
    sketches.replace(
        filter_valid_transactions(
            payments, "customer_id", "merchant_id", "transaction_time"
        )
        .groupBy(
            "merchant_id", floor_timestamp("transaction_time", DAY).alias("day_start")
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("payers"),
        )
    )
    return (
        sketches.read()
        .withColumn("day", to_utc_date("day_start").cast("string"))
        .selectExpr(
            "*", "explode(array(day, left(day, length(day) - 3), 'all')) AS period"
        )
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of valid payment amounts per merchant and currency."""
    summaries = (
        filter_valid_transactions(read_table(spark, data_dir, "source_transactions"))
        .groupBy("merchant_id", "currency")
        .agg(
            F.count("*").alias("payment_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            # percentile_approx uses doubles, so scale amounts to integer hundredths, which they represent exactly.
            F.expr(
                f"percentile_approx(bigint(amount * 100), array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS hundredths"
            ),
        )
    )
    quantiles = (
        f"CAST(hundredths[{i}] * 0.01 AS {AMOUNT_TYPE}) AS {name}"
        for i, name in enumerate(("p50", "p95", "p99"))
    )
    return summaries.selectExpr(
        "merchant_id",
        "currency",
        "payment_count",
        "min_amount",
        *quantiles,
        "max_amount",
    )

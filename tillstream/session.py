"""Spark sessions tuned for the library's jobs.

Results never depend on these settings: every job is correct in any time zone, with ANSI mode on or off.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more classes than the default cache size of 100, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application is single-tenant, so its streams can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access the driver's disk."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")

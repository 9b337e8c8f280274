"""Readers for the Parquet input tables at `<data_dir>/<name>.parquet`, each a single file or a folder of files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.joins import filter_by_keys
from tillstream.schemas import INPUT_TABLES, SourceTable
from tillstream.storage.folders import Folder

BATCH_BYTES_SETTING = "spark.tillstream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30
# Larger dimensions are first filtered to the batch's keys, to avoid shuffling the whole table in every batch.
SMALL_DIMENSION_BYTES = 128 * 2**20

# Returns the current rows of a dimension, including at least those whose key occurs in the DataFrame.
DimensionLookup = Callable[[SourceTable, DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the current customer and merchant dimensions."""
    return read_table(spark, data_dir, "customers"), read_table(
        spark, data_dir, "merchants"
    )


def read_dimension_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the customer and merchant change logs."""
    return read_table(spark, data_dir, "customer_changes"), read_table(
        spark, data_dir, "merchant_changes"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream an input table, covering both its existing files and those added later."""
    relative_path = f"{name}.parquet"
    if Folder(spark, data_dir).is_file(relative_path):
        # The file source requires a folder or a glob, so wrap a single file in a glob that matches only that file.
        relative_path = f"{{{relative_path}}}"
    return stream_files(
        spark, f"{data_dir}/{relative_path}", INPUT_TABLES[name], at_once
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, at_once: bool = False
) -> DataFrame:
    """Stream Parquet files in size-limited micro-batches. Set `at_once` to read a snapshot in a single batch."""
    # Spark would otherwise skip files that are copied in with a modification time older than a week.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if not at_once:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
    return reader.parquet(path)


def make_file_lookup(spark: SparkSession, data_dir: str) -> DimensionLookup:
    """Build a dimension lookup that lists the files on every call, so that a stream picks up replaced files."""

    def lookup(source: SourceTable, keys_df: DataFrame) -> DataFrame:
        dimension_df = read_table(spark, data_dir, source.copy)
        if (
            Folder(spark, data_dir).size(f"{source.copy}.parquet")
            <= SMALL_DIMENSION_BYTES
        ):
            return dimension_df
        return filter_by_keys(dimension_df, keys_df.select(source.key))

    return lookup

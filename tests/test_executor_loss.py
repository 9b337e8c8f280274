"""Tests that job results are unaffected by executor loss between steps."""

import pytest

from tests import awkward
from tests.comparing import assert_results_equal, run_sql
from tests.statements import JOBS, STATEMENTS
from tillstream.scratch import Steps
from tillstream.storage.table import Table


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.fixture(autouse=True)
def losses(spark, monkeypatch):
    def with_executor_loss(func):
        def wrapper(*args):
            simulate_executor_loss(spark)
            return func(*args)

        return wrapper

    monkeypatch.setattr(Table, "_write", with_executor_loss(Table._write))
    monkeypatch.setattr(Steps, "advance", with_executor_loss(Steps.advance))


@pytest.mark.parametrize("name", ["stream_sliding_revenue", "running_merchant_revenue"])
def test_batch_recomputed_from_stream_state_is_counted_once(
    spark, tmp_path, awkward_dir, name
):
    for batch in awkward.deliveries(in_log_order=False):
        result_df = JOBS[name](
            spark, awkward.write_tables(tmp_path / "data", batch), tmp_path / "work"
        )
    assert_results_equal(result_df, run_sql(awkward_dir, STATEMENTS[name]))


def test_iterative_job_recovers_from_checkpoints(spark, awkward_dir):
    rings_df = JOBS["fraud_rings"](spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_results_equal(rings_df, run_sql(awkward_dir, STATEMENTS["fraud_rings"]))

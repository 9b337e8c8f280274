"""Test that multi-step operators return the same result when all executor state is lost between steps."""

import pytest

from tests.llm.corpora import sort_rows
from tests.llm.test_jobs import run_query
from tests.test_executor_loss import simulate_executor_loss
from tillstream.llm import jobs, jobs_sql
from tillstream.scratch import Steps


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_steps_resume_from_shared_storage_after_executor_loss(
    spark, sample_dir, monkeypatch, job, statement
):
    original_advance = Steps.advance

    def advance_with_executor_loss(steps, df):
        materialized_df = original_advance(steps, df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(Steps, "advance", advance_with_executor_loss)
    assert sort_rows(job(spark, sample_dir).collect()) == sort_rows(
        run_query(sample_dir, statement)
    )

"""Test the built-in jobs on sample data: exact jobs against reference SQL, and model-based jobs against labels."""

import os
import zlib

import duckdb
import pytest

from tests.llm.corpora import sort_rows
from tillstream.llm import jobs, jobs_sql


def run_query(data_dir, statement, result_df=None):
    with duckdb.connect() as connection:
        for name in jobs.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        if result_df is not None:
            connection.register("result", result_df.toArrow())
        return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.repeated_passage_removal, jobs_sql.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["exact", "near", "passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert sort_rows(
        run_query(sample_dir, "FROM result", job(spark, sample_dir))
    ) == sort_rows(run_query(sample_dir, statement))


def test_toxicity_on_held_out_labels(spark, large_dir):
    statement = """
        SELECT sum(toxic * predicted) / sum(predicted), sum(toxic * predicted) / sum(toxic), list(doc_id)
        FROM result JOIN labels USING (doc_id) WHERE held_out"""
    [(precision, recall, held_out_ids)] = run_query(
        large_dir, statement, jobs.toxicity_scores(spark, large_dir)
    )
    assert precision > 0.9 and recall > 0.85
    assert {zlib.crc32(str(doc_id).encode()) % 5 for doc_id in held_out_ids} == {0}


def test_quality_accuracy_on_unseen_labels(spark, sample_dir):
    statement = (
        "SELECT avg((keep = (quality = 1))::INT) FROM result JOIN labels USING (doc_id)"
    )
    assert (
        run_query(sample_dir, statement, jobs.quality_scores(spark, sample_dir))[0][0]
        > 0.97
    )


def test_detects_all_license_notices_without_false_positives(spark, sample_dir):
    statement = """
        SELECT count_if(has_license) > 0, bool_and(has_license = regexp_matches(text, 'Licen|All rights reserved'))
        FROM result JOIN documents USING (doc_id)"""
    assert run_query(
        sample_dir, statement, jobs.license_notices(spark, sample_dir)
    ) == [(True, True)]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="needs a SentencePiece file in TOKENIZER_DIR",
)
def test_adapting_pretrained_vocabulary_improves_held_out_likelihood(spark, sample_dir):
    statement = "SELECT sum(vocabulary_score), sum(score), list(doc_id) FROM result WHERE held_out"
    [(baseline_score, adapted_score, held_out_ids)] = run_query(
        sample_dir, statement, jobs.likelihood_scores(spark, sample_dir)
    )
    assert baseline_score < 1.3 * adapted_score < 0
    assert {zlib.crc32(str(doc_id).encode()) % 5 for doc_id in held_out_ids} == {1}

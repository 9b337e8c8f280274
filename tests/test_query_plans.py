"""Tests for physical plan properties that timing on small tables can't reveal."""

import re

import pytest

from tests.awkward import make_change_event, payment, write_tables
from tillstream.operators import timeline
from tillstream.operators.enrich import enrich_customer, enrich_merchant
from tillstream.operators.joins import join_aggregate
from tillstream.plans import audits, replicas, reports, risk, serving


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_dimension_broadcast_is_not_forced(spark, sample_dir, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan(reports.revenue_cube(session, sample_dir))


def test_backfill_then_follow_changes_prunes_unused_columns(spark, awkward_dir, plan):
    plan_text = plan(serving.backfill_then_follow_changes(spark, awkward_dir))
    assert not re.search(
        "customer_name|payment_method|merchant_category|window_end", plan_text
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan(reports.top_merchants_daily(spark, sample_dir)),
    )


def test_json_is_parsed_once_per_key_and_value_without_python_udfs(
    spark, sample_dir, plan
):
    plan_text = plan(audits.renamed_merchant_windows(spark, sample_dir))
    assert plan_text.count("from_json(StructField(items") == 2
    assert "Python" not in plan_text


def test_trailing_totals_avoid_self_joins_and_range_frames(spark, awkward_dir, plan):
    assert not re.search(
        "SortMergeJoin|NestedLoop|Cartesian|RangeFrame",
        plan(risk.unusual_amounts(spark, awkward_dir)),
    )


def test_second_as_of_join_samples_hot_keys_without_running_first_join(
    spark, sample_dir, plan, monkeypatch
):
    sampled_plans = []
    monkeypatch.setattr(
        timeline, "_choose_cuts", lambda df, has_keys: sampled_plans.append(plan(df))
    )
    replicas.enrich_as_of_event_time(spark, sample_dir)
    assert len(sampled_plans) == 2 and not any(
        "Window" in plan_text for plan_text in sampled_plans
    )


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled and thresholds low enough for small tables to count as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    return session


def test_join_aggregate_uses_skew_join_for_hot_key(session, plan):
    df = session.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true)" in plan(joined_df)


def test_enrichment_uses_skew_joins_for_hot_merchant_and_null_customer_ids(
    session, plan
):
    fact_exprs = (
        "if(id % 3 = 0, NULL, id) AS customer_id",
        "if(id % 3 = 1, 0, id) AS merchant_id",
        "xxhash64(id) AS value",
    )
    dim_exprs = (
        "id AS customer_id",
        "id AS merchant_id",
        "'' full_name",
        "'' city",
        "'' merchant_name",
        "'' category",
    )
    fact_df, dim_df = (
        session.range(0, 60_000, numPartitions=4).selectExpr(*exprs)
        for exprs in (fact_exprs, dim_exprs)
    )
    enriched_df = enrich_merchant(enrich_customer(fact_df, dim_df), dim_df)
    assert enriched_df.toArrow().num_rows == 60_000
    assert (
        len(re.findall(r"\(\d+\) SortMergeJoin\(skew=true\)", plan(enriched_df))) == 2
    )

"""Tests for key, as-of and time-range lookups."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.comparing import to_row_counts
from tillstream.operators.joins import filter_by_keys
from tillstream.operators.lifecycle import match_refunds
from tillstream.schemas import CUSTOMERS
from tillstream.sources.files import make_file_lookup
from tillstream.sources.registry import load_writer_schemas


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_keys_are_broadcast_only_within_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr("tillstream.operators.joins.MAX_BROADCAST_KEYS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.sql("SELECT explode(array(1, 1, 2, NULL)) AS id")
    filtered_df = filter_by_keys(
        df, session.sql("SELECT explode(array(1, 1, NULL)) AS id")
    )
    assert to_row_counts(filtered_df) == Counter([(1,), (1,), (None,)])
    filtered_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_large_dimension_is_filtered_to_lookup_keys(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("tillstream.sources.files.SMALL_DIMENSION_BYTES", 100)
    keys_df = spark.sql("SELECT explode(array(3L, 3L, 999L, NULL)) AS customer_id")
    assert to_row_counts(
        make_file_lookup(spark, awkward_dir)(CUSTOMERS, keys_df).select("customer_id")
    ) == Counter([(3,)])


def test_loads_only_referenced_schemas_when_subject_exceeds_max_versions(
    spark, monkeypatch
):
    monkeypatch.setattr("tillstream.sources.registry.MAX_VERSIONS", 3)
    registry_df = spark.range(9).selectExpr(
        "id AS schema_id", "'s' AS subject", "1 schema_version", "'{}' schema_json"
    )
    used_ids_df = spark.sql("SELECT explode(array(7L, 7L, 2L, NULL)) AS schema_id")
    assert load_writer_schemas(registry_df, "s", used_ids_df).keys() == {2, 7}


def test_refunds_match_at_microsecond_precision_with_out_of_order_commit_times(spark):
    rng, window_micros = random.Random(11), 21
    events = [
        (rng.choice("aab"), seq, rng.randint(-300, 300), rng.random() < 0.6)
        for seq in range(600)
    ]
    expected = Counter()
    for key, seq, time, is_refund in events:
        settlement_seqs = (
            s
            for k, s, t, refund in events[:seq]
            if k == key and not refund and time - window_micros <= t <= time
        )
        expected[seq, max(settlement_seqs, default=None)] += is_refund

    events_df = spark.createDataFrame(
        events, "transaction_id STRING, seq BIGINT, micros BIGINT, is_refund BOOLEAN"
    )
    events_df = events_df.selectExpr(
        "transaction_id",
        "seq",
        "timestamp_micros(micros) AS committed_at",
        "1 AS amount",
        "is_refund",
    )
    matches_df = match_refunds(events_df, timedelta(microseconds=window_micros))
    assert to_row_counts(matches_df.select("refund_seq", "settlement_seq")) == expected

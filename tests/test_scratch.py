"""Tests that exiting a temporary_tables context deletes only its own intermediate tables."""

import pytest

from tillstream.scratch import Steps, truncate_lineage, temporary_tables


@pytest.fixture
def count_tables(tmp_path, monkeypatch):
    monkeypatch.setattr("tillstream.scratch.shared_folder", lambda _: tmp_path)
    return lambda: len(list(tmp_path.glob("tillstream/*")))


def test_only_tables_initialized_inside_context_are_deleted(spark, count_tables):
    existing_df = truncate_lineage(spark.range(5))
    steps = Steps(spark)
    with temporary_tables():
        outer_df = truncate_lineage(existing_df.where("id > 0"))
        with temporary_tables():
            result_df = steps.advance(truncate_lineage(outer_df.where("id > 1")))
        assert (count_tables(), outer_df.count()) == (3, 4)
    assert (count_tables(), existing_df.count(), result_df.count()) == (2, 5, 3)


def test_completed_tables_are_deleted_on_exception(spark, count_tables):
    with pytest.raises(RuntimeError), temporary_tables():
        truncate_lineage(spark.range(5))
        raise RuntimeError
    assert count_tables() == 0

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    sort_rows,
    make_edge_case_rows,
)
from tillstream.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(build_lookup_table(64)).values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(("shards", "size"), [(4, 100), (0, 101), (8, 7)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_matches_lookup_table(spark):
    sharded_df = assign_shards(
        documents(spark, make_edge_case_rows()).withColumn("shard", F.lit("old")),
        5,
        table_size=101,
    )
    assert collect_ids_and_texts(sharded_df) == sort_rows(make_edge_case_rows())
    for slot, shard in sharded_df.selectExpr(
        "pmod(xxhash64(string(doc_id)), 101)", "shard"
    ).collect():
        assert shard == build_lookup_table(5, 101)[slot]


def test_shard_assignment_is_balanced_shuffle_free_and_preserved_on_write(
    spark, tmp_path
):
    sharded_df = assign_shards(spark.range(0, 160_000, 8).toDF("doc_id"), 8)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    sizes = dict(
        write_shards(sharded_df, f"{tmp_path}/shards")
        .groupBy("shard")
        .sum("n_docs")
        .collect()
    )
    assert sum(sizes.values()) == 20_000 and all(
        2_300 < sizes[shard] < 2_700 for shard in range(8)
    )
    assert sharded_df.exceptAll(spark.read.parquet(f"{tmp_path}/shards")).isEmpty()


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), 3), f"{tmp_path}/shards"
        ).collect()
        == []
    )

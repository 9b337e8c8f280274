import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    sort_rows,
    make_edge_case_rows,
)
from tillstream.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)

TEXTS = (
    ["Hot text", "hOT TEXT"] * 30
    + [f"text {i % 50}" for i in range(80)]
    + ["É", "é", "hot  text", "hot text "]
)
ROWS = [*enumerate(TEXTS), (59, "hot text"), (None, "hot text"), *make_edge_case_rows()]


def get_expected_groups():
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: -1 if row[0] is None else row[0], reverse=True
    ):
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    return ids_by_digest


@pytest.mark.parametrize("counters", [1, 4, None])
def test_matches_brute_force_regardless_of_heavy_hitters(spark, counters):
    expected = (
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in get_expected_groups().items()
        for rank, doc_id in enumerate(ids)
    )
    assert sort_rows(
        mark_exact_duplicates(documents(spark, ROWS), counters).collect()
    ) == sort_rows(expected)


def test_keeps_one_canonical_row_per_duplicate_group(spark):
    deduplicated = collect_ids_and_texts(
        drop_exact_duplicates(documents(spark, ROWS), 4)
    )
    assert Counter(doc_id for doc_id, _ in deduplicated) == Counter(
        ids[0] for ids in get_expected_groups().values()
    )


def test_merged_misra_gries_summary_satisfies_error_bound(spark):
    df = spark.range(7_000, numPartitions=70).selectExpr(
        "if(id % 3 = 0, -1, if(id < 1500, -2, id)) AS value"
    )
    summary = dict(misra_gries(df, "value", 9).collect())
    assert len(summary) <= 9
    for value, count in {-1: 2_334, -2: 1_000}.items():
        assert count - 700 <= summary[value] <= count


def test_empty_table(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []

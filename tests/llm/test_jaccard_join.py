from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_ids_and_texts,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    tokenize,
)
from tillstream.llm import voronoi
from tillstream.llm.jaccard_join import drop_near_duplicates, jaccard_join

# (base text seed, unique suffix length) pairs. Variants match ("linked"), fall below the similarity threshold
# ("unlinked"), or are connected only through variants with shorter suffixes ("bridged").
EDGE_CASE_VARIANTS = [("linked", 9), ("unlinked", 10), ("bridged", 12), ("bridged", 1)]


def get_shingles(text):
    words = tokenize(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_components(rows, threshold_percent=75):
    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{node} for node in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    component_ids = [
        min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[node]), component_ids[node], degrees[node])
        for node, row in enumerate(rows)
    ]


def make_near_duplicate_rows():
    """Build near duplicates above, below and exactly at the threshold, a long match chain and shared boilerplate."""
    boilerplate = generate_prose("banner", 40)
    chain_words = generate_prose("chain", 200).split()
    tie_words = generate_prose("tie", 20).split()
    texts = [
        replace_random_words(generate_prose(cluster, 120), (cluster, i), i % 5)
        for cluster in range(4)
        for i in range(4 + 9 * cluster)
    ]
    texts += [f"{boilerplate} {generate_prose(('tail', i), i)}" for i in range(25)]
    texts += [
        f"{generate_prose(seed, 60)} {generate_prose((seed, i), suffix_len)}"
        for seed, suffix_len in EDGE_CASE_VARIANTS
        for i in range(suffix_len, 60, 15)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        " ".join(tie_words),
        " ".join(tie_words[:16]),
        " ".join(tie_words[5:]),
        "Two Words",
        "two\nwords",
        "TWO",
        "É",
        "é",
    ]
    return [((index * 37) % 1009, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(("percent", "task_places"), [(75, 1024), (75, 12), (50, 1024)])
def test_matches_brute_force(spark, percent, task_places):
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (None, generate_prose(0, 120)),
        (9010, replace_random_words(generate_prose("long", 30_000), 1, 500)),
    ]
    result = jaccard_join(
        documents(spark, rows), percent / 100, task_places=task_places
    )
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_components(rows, percent)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (7, generate_prose(0, 100)),
        (3, replace_random_words(generate_prose(0, 100), 1, 1)),
        (None, generate_prose(0, 100)),
        *make_edge_case_rows(),
    ]
    assert collect_ids_and_texts(
        drop_near_duplicates(documents(spark, rows))
    ) == sort_rows({rows[1], *make_edge_case_rows()})


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def make_region_table(shingle_sets):
    return pa.table(
        {
            "side": pa.array([voronoi.BOTH] * len(shingle_sets), pa.int32()),
            "node": range(len(shingle_sets)),
            "copies": [1] * len(shingle_sets),
            "size": list(map(len, shingle_sets)),
            "shingles": [
                np.array(list(map(hash, shingles))).tobytes()
                for shingles in shingle_sets
            ],
            "met_in": [b""] * len(shingle_sets),
        }
    )


@pytest.mark.parametrize("slack", [0, 0.125, 1])
def test_two_level_partitioning_counts_each_similar_pair_exactly_once(slack):
    def partition_region(region):
        indices, cells, sides = voronoi._place(
            region, region[:: len(region) // 3 + 1], 0.25, slack
        )
        return [
            voronoi._with_sides(
                region.take(indices[cells == cell]), sides[cells == cell]
            )
            for cell in set(cells)
        ]

    rows = make_near_duplicate_rows()
    degrees = Counter()
    for subregion in partition_region(
        make_region_table([get_shingles(text) for _, text in rows])
    ):
        for leaf in partition_region(subregion):
            degrees.update(
                {
                    row["node"]: row["links"]
                    for row in voronoi._compare_region_pairs(
                        leaf, Fraction(3, 4)
                    ).to_pylist()
                }
            )
    assert [degrees[node] for node in range(len(rows))] == [
        row[3] for row in brute_force_components(rows)
    ]


def test_partitioning_separates_unrelated_clusters_without_replication():
    region = make_region_table(
        [
            get_shingles(replace_random_words(generate_prose(i // 10, 200), i, 2))
            for i in range(30)
        ]
    )
    indices, cells, _ = voronoi._place(region, region[::10], 0.25)
    assert (indices.tolist(), cells.tolist()) == (
        list(range(30)),
        [0] * 10 + [4] * 10 + [8] * 10,
    )

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_ids_and_texts,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstream.llm import decontamination
from tillstream.llm.decontamination import drop_contaminated, mark_contamination
from tillstream.llm.tiling import find_greedy_tiles

COMMON_PREFIX = "which of the following statements is true"
BENCHMARK_ITEMS = [
    (i, f"{COMMON_PREFIX} {generate_prose(('item', i), 3 + 6 * i)}") for i in range(6)
]
BENCHMARK_ITEMS += [
    (6, None),
    (7, "too short"),
    (None, generate_prose("nameless item", 20)),
    BENCHMARK_ITEMS[2],
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, None], [*text, None], []
    while True:
        longest_match = (0, 0, 0)
        for pattern_pos, text_pos in (
            (i, j) for i, a in enumerate(pattern) for j, b in enumerate(text) if a == b
        ):
            length = 0
            while (
                pattern[pattern_pos + length] is not None
                and pattern[pattern_pos + length] == text[text_pos + length]
            ):
                length += 1
            longest_match = (
                (pattern_pos, text_pos, length)
                if length > longest_match[2]
                else longest_match
            )
        pattern_pos, text_pos, length = longest_match
        if length < min_match:
            return tiles
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append(longest_match)


def brute_force_contamination(text):
    matches = []
    for item_id, item_text in BENCHMARK_ITEMS:
        item_tokens, doc_tokens = (
            re.findall(r"[^\W_]+", (raw_text or "").lower())
            for raw_text in (item_text, text)
        )
        tiles = sorted(brute_force_tiles(item_tokens, doc_tokens, 4))
        if (
            tiles
            and (coverage := sum(tile[2] for tile in tiles) / len(item_tokens)) >= 0.6
        ):
            matches.append((item_id, coverage, tiles))
    return (
        bool(matches),
        len(matches),
        *max(matches, key=lambda match: match[1], default=(None, 0.0, [])),
    )


def make_contaminated_rows():
    words = BENCHMARK_ITEMS[5][1].split()
    reordered = " filler ".join(
        " ".join(words[start : start + 5]) for start in range(35, -1, -5)
    )
    texts = [
        reordered,
        BENCHMARK_ITEMS[2][1].upper().replace(" ", ",\n"),
        f"{generate_prose('deep', 5_000)} {BENCHMARK_ITEMS[8][1]}",
        COMMON_PREFIX,
    ]
    texts += [
        " ".join(reversed(words)),
        *(" ".join(words[-length:]) for length in (23, 24)),
    ]
    texts += [
        f"{generate_prose(edits, 30)} {replace_random_words(BENCHMARK_ITEMS[4][1], edits, edits)}"
        for edits in range(9)
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(pattern, text, min_match):
    tiles = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == brute_force_tiles(pattern, text, min_match)


def test_matches_brute_force_and_detects_reordered_items(spark, benchmark):
    result = mark_contamination(documents(spark, make_contaminated_rows()), benchmark)
    actual = [(*row[:-1], list(map(tuple, row.tiles))) for row in result.collect()]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_contamination(text))
        for doc_id, text in make_contaminated_rows()
    )
    assert {row[0] for row in actual if row[1]} & set(range(7)) == {0, 1, 2, 3, 6}


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_keeps_clean_rows_with_and_without_broadcast(
    spark, benchmark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "tillstream.llm.documents.MAX_BROADCAST_ROW_KEYS", broadcast_limit
    )
    rows = [
        *make_edge_case_rows(),
        (9004, BENCHMARK_ITEMS[3][1]),
        (None, BENCHMARK_ITEMS[4][1]),
    ]
    assert collect_ids_and_texts(
        drop_contaminated(documents(spark, rows), benchmark)
    ) == sort_rows(make_edge_case_rows())


def test_probe_seeds_exclude_common_prefix(spark):
    items = decontamination._prepare_benchmark_items(
        spark.createDataFrame(BENCHMARK_ITEMS[1:6], "item_id long, text string"), 4, 0.6
    )
    assert (
        decontamination._select_probe_seeds(items, 4)
        .groupBy("seed")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_empty_tables(spark, benchmark):
    assert mark_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        not mark_contamination(
            documents(spark, BENCHMARK_ITEMS[:1]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )

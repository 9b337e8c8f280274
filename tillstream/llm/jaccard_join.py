"""Exact similarity self-join of documents by the Jaccard distance between their sets of word shingles.

Pivots partition the metric space into Voronoi regions, documents near a boundary are replicated across it, and each
region is joined recursively (`voronoi`). Documents can't be the initial pivots: unrelated texts are all at distance 1
from each other, so every window would contain the whole corpus. Single-shingle sets are used instead.

With ties broken by rarest shingle, a set lies in the cell of its rarest shingle, and a set of size `n` is `i / n` away
from the cell of its `i`-th next rarest. The intersection of two linked documents lies in some cell and within the
radius of both, so both are in that cell's window. (This is prefix filtering in the set similarity join literature.)
Windows with a single document are dropped, which prunes most of a corpus without shuffling its sets.

A shingle that occurs only once is in no intersection. Equal-sized sets that differ only in such shingles, like copies
of a form with a serial number, are therefore equidistant from every other set and are collapsed into a single node.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import counts_to_offsets, ranges, mark_run_starts
from tillstream.llm.census import map_with_global_counts
from tillstream.llm.documents import (
    filter_by_row_keys,
    materialize_with_row_ids,
    text_key,
    get_unused_column_name,
)
from tillstream.llm.voronoi import BOTH, join_regions
from tillstream.llm.words import RollingHash, mix64, split_words
from tillstream.operators.graph import connected_components
from tillstream.operators.joins import join_aggregate
from tillstream.scratch import truncate_lineage

_SHINGLE_SET_SCHEMA = "doc_id long, text_key long, size long, links_twins boolean, digest binary, cells array<long>, shingles binary"


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    task_places: int = 1024,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity greater than or equal to `threshold`.

    A document's set holds its distinct n-grams of `shingle_size` words after ASCII lowercasing; a shorter text is one
    shingle. Shingles are compared by 64-bit hashes. `task_places` is the number of documents a task compares at once
    and does not affect the result.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component)
    and `n_links` (the number of other rows it is linked to). The list of pairs is never materialized.

    Null or blank text has no shingles and no links. Texts are never truncated. Each row is treated as a separate
    document, so duplicate rows are linked to each other. `component_id` is null only if every id in the component
    is null. Other columns are ignored, and empty input returns no rows.
    """
    components = _find_duplicate_components(docs, threshold, shingle_size, task_places)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    task_places: int = 1024,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each `jaccard_join` component, preserving all input columns.

    Rows without words have no links and are all kept. Ties on both id and text are broken arbitrarily.
    """
    linked = _find_duplicate_components(
        docs, threshold, shingle_size, task_places
    ).where("n_links > 0")
    duplicate_keys = linked.groupBy("doc_id", "text_key").agg(
        F.bool_or("leads").alias("stays"), F.count("*").alias("rows")
    )
    duplicate_keys = truncate_lineage(duplicate_keys.where("NOT stays OR rows > 1"))
    unique_docs = filter_by_row_keys(docs, duplicate_keys, "anti")
    tied_rows = duplicate_keys.where("stays")
    if tied_rows.isEmpty():
        return unique_docs
    key_col = get_unused_column_name(docs, "text_key")
    tied_rows = filter_by_row_keys(docs, tied_rows, "semi").withColumn(
        key_col, text_key()
    )
    return unique_docs.union(
        tied_rows.dropDuplicates(["doc_id", key_col]).drop(key_col)
    )


def _find_duplicate_components(
    docs: DataFrame, threshold: float, shingle_size: int, task_places: int
) -> DataFrame:
    """Return the `jaccard_join` columns plus `text_key` and `leads`, which marks a linked component's canonical row."""
    if not 0 < threshold <= 1 or shingle_size < 1 or task_places < 4:
        raise ValueError(
            "the threshold must lie in (0, 1], a shingle needs a word and a task four places"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shingle_fn = partial(_Shingles, width=shingle_size)
    summary_fn = partial(_summarise_shingle_sets, threshold=min_similarity)
    # Short keys are safe: frequencies only order the shingles, and any order gives an exact result.
    shingle_sets = materialize_with_row_ids(
        map_with_global_counts(
            docs, shingle_fn, summary_fn, _SHINGLE_SET_SCHEMA, key_bytes=4
        )
    )

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    digest_groups = shingle_sets.where("digest IS NOT NULL").groupBy(
        "digest", "links_twins"
    )
    digest_groups = digest_groups.agg(
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
        F.min(sort_key).alias("leader"),
    )
    digest_groups = truncate_lineage(digest_groups)
    nodes = shingle_sets.where("digest IS NOT NULL").selectExpr(
        "row AS node", "size", "cells", "shingles"
    )
    members = truncate_lineage(
        _assign_initial_regions(
            nodes.join(digest_groups.select("node", "copies"), "node")
        )
    )
    matches = truncate_lineage(join_regions(members, min_similarity, task_places))

    roots = connected_components(matches.selectExpr("node AS a", "root AS b"))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    digest_groups = digest_groups.join(roots, "node", "left").join(
        link_counts, "node", "left"
    )
    n_links_expr = "coalesce(links, 0) + if(links_twins, copies - 1, 0) AS n_links"
    digest_groups = digest_groups.selectExpr(
        "digest", "leader", "coalesce(root, node) AS root", n_links_expr
    )
    canonical_rows = digest_groups.groupBy("root").agg(F.min("leader").alias("leader"))
    digest_groups = join_aggregate(
        digest_groups.drop("leader"), canonical_rows, ["root"]
    )

    return (
        shingle_sets.join(digest_groups, "digest")
        .unionByName(shingle_sets.where("digest IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "text_key",
            "size AS n_shingles",
            "if(n_links > 0, leader.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "leader.doc_id <=> doc_id AND leader.text_key = text_key AS leads",
        )
    )


class _Shingles:
    """Hashes of all shingles in a block's texts, in order of occurrence."""

    def __init__(self, texts: pa.ChunkedArray, width: int):
        words = split_words(pc.ascii_lower(texts))
        widths = np.clip(words.counts, 1, width)
        counts = words.counts - widths + 1
        hashes = RollingHash(words.hashes()).of(
            ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        self.keys = self.routes = mix64(hashes)
        self.offsets = counts_to_offsets(counts)


def _summarise_shingle_sets(
    block: pa.Table, shingles: _Shingles, totals: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Compute each set's `size` and, for join candidates, its prefix `cells` and `shingles` that occur more than once.

    Sets with the same `digest` collapse into one node, and `links_twins` indicates whether they link to each other.
    """
    digests, cells, packed = ([None] * len(block) for _ in range(3))
    doc_slices = list(map(slice, shingles.offsets, shingles.offsets[1:]))
    sizes = np.array(
        [
            np.count_nonzero(mark_run_starts(np.sort(shingles.keys[doc_slice])))
            for doc_slice in doc_slices
        ]
    )
    singleton_counts = np.diff(
        np.flatnonzero(totals == 1).searchsorted(shingles.offsets)
    )
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    for row in np.flatnonzero((sizes > 0) & (singleton_counts < prefix_lengths)):
        hashes = shingles.keys[doc_slices[row]]
        frequencies = totals[doc_slices[row]]
        shared_hashes, first_indices = np.unique(
            hashes[frequencies > 1], return_index=True
        )
        hashes_by_frequency = shared_hashes[
            frequencies[frequencies > 1][first_indices].argsort(kind="stable")
        ]
        cells[row] = hashes_by_frequency[
            : prefix_lengths[row] - singleton_counts[row]
        ].view(np.int64)
        packed[row] = shared_hashes.tobytes()
        digests[row] = hashlib.blake2b(
            packed[row] + sizes[row].tobytes(), digest_size=16
        ).digest()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_key": block["text_key"],
            "size": sizes,
            "links_twins": (sizes - singleton_counts) * threshold.denominator
            >= (sizes + singleton_counts) * threshold.numerator,
            "digest": pa.array(digests, pa.binary()),
            "cells": pa.array(cells, pa.list_(pa.int64())),
            "shingles": pa.array(packed, pa.binary()),
        }
    )


def _assign_initial_regions(nodes: DataFrame) -> DataFrame:
    """Replicate each set to the regions that contain its cells' windows.

    Near-duplicates share hundreds of windows. Any union of windows is a valid region, so each window is assigned to the
    smallest node id within two hops, and a cluster of near-duplicates becomes one region instead of hundreds. A pair
    that still co-occurs in several regions is counted only in the first.
    """
    windows = nodes.select("node", F.explode("cells").alias("cell"))
    shared_cells = (
        windows.groupBy("cell")
        .agg(F.min("node").alias("label"), F.count("*").alias("held"))
        .where("held > 1")
    )
    by_node = join_aggregate(windows, shared_cells, ["cell"]).groupBy("node")
    by_node = by_node.agg(
        F.min("label").alias("label"), F.collect_list("cell").alias("cells")
    )
    windows = truncate_lineage(by_node).select(
        "node", "label", F.explode("cells").alias("cell")
    )
    regions = windows.groupBy("cell").agg(F.min("label").alias("region"))
    by_node = join_aggregate(windows.drop("label"), regions, ["cell"]).groupBy("node")
    by_node = by_node.agg(
        F.expr("sort_array(collect_set(lpad(hex(region), 16, '0'))) AS regions")
    )
    members = nodes.join(by_node, "node").select(
        "*", F.posexplode("regions").alias("earlier", "region")
    )
    prior_regions_expr = "unhex(array_join(slice(regions, 1, earlier), '')) AS met_in"
    return members.selectExpr(
        "region",
        f"{BOTH} AS side",
        "node",
        "copies",
        "size",
        "shingles",
        prior_regions_expr,
    )

"""Set similarity join under the Jaccard distance, using recursive Voronoi partitioning within each region.

This follows Quickjoin (Jacox and Samet, 2008) and its distributed form (Silva and Reed, 2012). Pivots are sampled
from a region, and every member is assigned to the cell of its nearest pivot. If `x` in cell `i` and `y` in cell `j`
are at most `radius` apart, the triangle inequality gives `d(x, j) <= d(x, i) + 2 * radius`, and likewise for `y`.
A region therefore splits into one subregion per cell, plus one per pair of cells with their two boundary windows as
its left and right sides. Every pair within `radius` is compared in exactly one subregion.

Regions too large for a task are split by Spark, level by level. The rest are split further within their task.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    factorize,
    to_list_array,
    counts_to_row_indices,
    unpack_binary,
)
from tillstream.llm.words import mix64
from tillstream.scratch import truncate_lineage

# A region whose members all have side BOTH is self-joined; otherwise LEFT is joined with RIGHT.
BOTH, LEFT, RIGHT = 0, 1, 2
MEMBER_SCHEMA = "region string, side int, node long, copies long, size long, shingles binary, met_in binary"

# A set with more elements than this uses multiple units of task capacity.
_ELEMENTS_PER_PLACE = 1024
_MAX_PIVOTS = 96
_LOCAL_PIVOTS = 4
_MIN_PAIRS_TO_SPLIT = 32
_MATRIX_COLUMNS = 4096
_ROUNDING = 1e-9


def join_regions(
    members: DataFrame, threshold: Fraction, task_capacity: int
) -> DataFrame:
    """Link the nodes in each region whose similarity is at least `threshold`, without emitting every pair.

    `members` follows `MEMBER_SCHEMA` and is read several times. A `node` represents `copies` sets of `size` elements,
    and `shingles` lists every element it may share with another set. Pairs with a common value in `met_in` are
    skipped because another region handles them.

    Returns rows with a linked `node`, a `root` it is connected to, and `links`, a partial count of the documents it
    is linked to. Sum `links` by node to get the total.
    """

    def join_region(region: pa.Table) -> pa.Table:
        return pa.concat_tables(_join_recursively(region, threshold))

    task_sized = reduce(
        DataFrame.unionByName,
        _iter_task_sized_regions(members, float(1 - threshold), task_capacity),
    )
    # Range partitioning balances members across tasks; hash partitioning would put several full regions in one task.
    regions = task_sized.repartitionByRange("region").groupBy("region")
    return regions.applyInArrow(join_region, "node long, root long, links long")


def _iter_task_sized_regions(
    members: DataFrame, radius: float, task_capacity: int
) -> Iterator[DataFrame]:
    """Yield the members of the regions that fit in a task at each split level. Four sets of any size always fit."""
    member_cost = F.least(
        F.ceil(F.col("size") / _ELEMENTS_PER_PLACE), F.lit(task_capacity // 4)
    )
    load = F.sum(member_cost) / task_capacity
    # At worst a subregion has two whole cells, or one cell from each side. Add 25% headroom for skewed cells.
    num_pivots = F.least(
        F.ceil(load * F.when(F.min("side") == BOTH, 2.5).otherwise(1.25)),
        F.lit(_MAX_PIVOTS),
    )
    for depth in count():
        region_loads = members.groupBy("region").agg(
            F.ceil(load).alias("tasks"), num_pivots.alias("pivots")
        )
        oversized = truncate_lineage(region_loads.where("tasks > 1"))
        if oversized.isEmpty():
            yield members
            return
        yield members.join(oversized, "region", "anti")
        members = truncate_lineage(
            _split_large_regions(members.join(oversized, "region"), radius, depth)
        )


def _split_large_regions(members: DataFrame, radius: float, depth: int) -> DataFrame:
    """Hash each region into `tasks` buckets, then split every bucket into subregions using the region's pivots."""
    # Near-duplicates all have the same nearest pivot. Treating similar distances as ties spreads them across cells,
    # and as the tolerance grows to 1, every region must eventually shrink.
    tolerance = min(0.125 * 2**depth, 1.0)

    def split_bucket(bucket: pa.Table, pivots: pa.Table) -> pa.Table:
        rows, cells, sides = _place(
            bucket, pivots.sort_by("slot"), radius, tolerance, depth
        )
        targets = pa.StructArray.from_arrays(
            [cells, sides.astype(np.int32)], ["cell", "new_side"]
        )
        targets = to_list_array(targets, rows.searchsorted(np.arange(len(bucket) + 1)))
        return bucket.drop_columns("lane").append_column("targets", targets)

    node_hash = F.xxhash64("node", F.lit(depth))
    slots = members.withColumn("slot", F.pmod(node_hash, F.col("pivots")))
    pivots = slots.groupBy("region", "tasks", "slot").agg(
        F.min_by(F.struct("size", "shingles"), node_hash).alias("pivot")
    )
    pivots = pivots.selectExpr(
        "region", "explode(sequence(0L, tasks - 1)) AS lane", "slot", "pivot.*"
    )
    bucketed = members.withColumn(
        "lane", F.pmod(F.xxhash64(node_hash), F.col("tasks"))
    ).drop("tasks", "pivots")
    pivots = pivots.toDF(*pivots.columns)
    cogrouped = bucketed.groupBy("region", "lane").cogroup(
        pivots.groupBy("region", "lane")
    )
    assigned = cogrouped.applyInArrow(
        split_bucket,
        f"{MEMBER_SCHEMA}, targets array<struct<cell: long, new_side: int>>",
    )
    subregion_cols = {
        "region": F.concat_ws("/", "region", "cell"),
        "side": F.col("new_side"),
    }
    return (
        assigned.select("*", F.inline("targets"))
        .withColumns(subregion_cols)
        .drop("targets", "cell", "new_side")
    )


def _place(
    members: pa.Table,
    pivots: pa.Table,
    radius: float,
    tolerance: float = 0.0,
    salt: int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign members to a home cell and boundary windows. Return each assignment's row index, subregion and side.

    The home cell is chosen by hash among the pivots within `tolerance` of the nearest. Windows widen by `tolerance`.
    """
    intersection, union = _compute_overlap_sizes(members, pivots)
    distances = 1 - intersection / union
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    seeds = mix64(members["node"].to_numpy().view(np.uint64)) + salt * _MAX_PIVOTS
    tie_breakers = mix64(seeds[:, None] + np.arange(len(pivots), dtype=np.uint64)) | 1
    home_cells = np.where(excess_distances <= tolerance, tie_breakers, 0).argmax(axis=1)

    rows, target = np.nonzero(excess_distances <= 2 * radius + tolerance + _ROUNDING)
    home = home_cells[rows]
    sides = members["side"].to_numpy()[rows]
    sides = np.where(
        sides == BOTH,
        np.select([home < target, home > target], [LEFT, RIGHT], BOTH),
        sides,
    )
    cells = np.where(
        sides == RIGHT, target * len(pivots) + home, home * len(pivots) + target
    )
    return rows, cells, sides


def _join_recursively(region: pa.Table, threshold: Fraction) -> Iterator[pa.Table]:
    """Split a region recursively while that prunes at least a third of its candidate pairs, then compare the rest."""
    num_pairs = _count_pairs(region["side"].to_numpy())
    if num_pairs >= _MIN_PAIRS_TO_SPLIT:
        hashes = mix64(region["node"].to_numpy().view(np.uint64) + len(region))
        rows, cells, sides = _place(
            region, region.take(hashes.argsort()[:_LOCAL_PIVOTS]), float(1 - threshold)
        )
        cell_masks = [cells == cell for cell in np.unique(cells)]
        if 3 * sum(_count_pairs(sides[mask]) for mask in cell_masks) <= 2 * num_pairs:
            for mask in cell_masks:
                yield from _join_recursively(
                    _with_sides(region.take(rows[mask]), sides[mask]), threshold
                )
            return
    yield _compare_region_pairs(region, threshold)


def _count_pairs(sides: np.ndarray) -> int:
    both, left, right = np.bincount(sides, minlength=3)
    return both * (both - 1) // 2 + left * right


def _with_sides(members: pa.Table, sides: np.ndarray) -> pa.Table:
    return members.drop_columns("side").append_column(
        "side", pa.array(sides, pa.int32())
    )


def _compare_region_pairs(region: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a region's pairs exactly and return the component root and link count of each linked node."""
    sides, nodes, copies = (
        region[name].to_numpy() for name in ("side", "node", "copies")
    )
    left_rows = np.flatnonzero(sides != RIGHT)
    right_rows = np.flatnonzero(sides != LEFT)
    left = region.take(left_rows)
    right = region.take(right_rows)
    intersection, union = _compute_overlap_sizes(left, right)
    is_linked = intersection * threshold.denominator >= union * threshold.numerator
    is_linked &= _compute_intersection_sizes(left["met_in"], right["met_in"]) == 0
    src, dst = np.nonzero(np.triu(is_linked, 1) if sides[0] == BOTH else is_linked)
    src, dst = left_rows[src], right_rows[dst]
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = _find_component_roots(nodes, src, dst)
    return pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
    return roots


def _compute_overlap_sizes(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the left and right sets."""
    intersection = _compute_intersection_sizes(left["shingles"], right["shingles"])
    return (
        intersection,
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - intersection,
    )


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Multiply the two sides' incidence matrices in column blocks, using only the values present on both sides."""
    values, offsets = unpack_binary(
        pa.chunked_array(left.chunks + right.chunks, left.type), np.uint64
    )
    uniques, codes = factorize(values)
    present_by_side = [
        np.bincount(side, minlength=len(uniques)) > 0
        for side in np.split(codes, [offsets[len(left)]])
    ]
    is_common = present_by_side[0] & present_by_side[1]
    value_mask = is_common[codes]
    rows = counts_to_row_indices(np.diff(offsets))[value_mask]
    columns = (np.cumsum(is_common) - 1)[codes[value_mask]]
    sizes = np.zeros((len(left), len(right)), np.int64)
    num_columns = np.count_nonzero(is_common)
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        block = np.zeros(
            (len(left) + len(right), min(num_columns - start, _MATRIX_COLUMNS)),
            np.float32,
        )
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        block[rows[in_block], columns[in_block] - start] = 1
        sizes += (block[: len(left)] @ block[len(left) :].T).astype(np.int64)
    return sizes

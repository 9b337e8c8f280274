"""Corpus-wide occurrence counts for each document's fingerprints.

A corpus has about as many fingerprints (windows, shingles) as words, so shuffling one row per fingerprint would move
several times its size. Instead, documents are grouped into blocks and fingerprints into buckets, both of bounded size:

1. Each block pre-aggregates its fingerprint counts and emits one packed row per bucket.
2. Each bucket sums the partial counts and returns totals to the blocks, only for fingerprints that occur more than once.
3. Each block is cogrouped with its totals. Spark reuses the shuffle from step 1, so the texts are shuffled only once.

A block emits each distinct fingerprint once, so even a passage in a third of all documents does not create a hot key.
Block and bucket assignment depends only on content, so task retries are deterministic.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    factorize,
    pack_binary,
    ranges,
    mark_run_starts,
    unpack_binary,
)
from tillstream.llm.documents import raw_text, text_key

MIN_BLOCK_BYTES = 6 * 2**20
MAX_BLOCK_BYTES = 64 * 2**20

# Target bytes of source text per packed row, equivalent to about 30 fingerprints.
_ROW_TEXT_BYTES = 192
_MAX_TOTAL = 2**32 - 1
_COUNT_RESULT_DTYPE = np.dtype([("entry", "<u4"), ("total", "<u4")])


class Fingerprints(Protocol):
    """Two 64-bit hashes per fingerprint in a block: `routes` selects its bucket and `keys` identifies it there."""

    keys: np.ndarray
    routes: np.ndarray


def map_with_global_counts(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.ChunkedArray], Fingerprints],
    map_fn: Callable[[pa.Table, Fingerprints, np.ndarray], pa.Table],
    schema: str,
    key_bytes: int = 8,
    block_bytes: int | None = None,
) -> DataFrame:
    """Apply `map_fn(block, fingerprints, totals)` to blocks with the columns `doc_id`, `text_key` and `text`.

    `totals` holds the corpus-wide count of each fingerprint from `fingerprint_fn(texts)`, capped at 2 ** 32 - 1.
    Keys are truncated to `key_bytes` for the shuffle. Keys that collide within a bucket are counted together, so totals
    never undercount and are consistent across blocks. The bucket count scales with the corpus, keeping the collision
    probability below `2 ** (25 - 8 * key_bytes)` per fingerprint. `block_bytes` defaults to `choose_block_size`.
    """
    corpus_bytes = docs.agg(F.sum(F.octet_length(raw_text()) + 64)).first()[0] or 0
    num_blocks = max(
        corpus_bytes // (block_bytes or choose_block_size(corpus_bytes)) + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    key_dtype = np.dtype(f"<u{key_bytes}")

    def count_block_keys(block: pa.Table) -> pa.Table:
        keys, bucket_ids, key_indices = _bucket_distinct_keys(
            fingerprint_fn(block["text"]), num_blocks
        )
        bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids))
        offsets = np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "bucket": bucket_ids[bucket_starts].astype(np.int32),
                "block": pa.repeat(block["block"][0], len(bucket_starts)),
                "first_entry": bucket_starts,
                "keys": pack_binary(keys.astype(key_dtype), offsets),
                "counts": pack_binary(
                    np.bincount(key_indices).astype(np.uint32), offsets
                ),
            }
        )

    def sum_bucket_counts(bucket: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(bucket["keys"], key_dtype)
        _, codes = factorize(keys)
        totals = np.bincount(codes, unpack_binary(bucket["counts"], np.uint32)[0])[
            codes
        ]
        repeated = np.flatnonzero(totals > 1)
        results = np.empty(len(repeated), _COUNT_RESULT_DTYPE)
        results["entry"] = ranges(bucket["first_entry"].to_numpy(), np.diff(offsets))[
            repeated
        ]
        results["total"] = np.minimum(totals[repeated], _MAX_TOTAL)
        offsets = repeated.searchsorted(offsets)
        return pa.table(
            {"block": bucket["block"], "answers": pack_binary(results, offsets)}
        ).filter(np.diff(offsets) > 0)

    def map_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        fingerprints = fingerprint_fn(block["text"])
        keys, _, key_indices = _bucket_distinct_keys(fingerprints, num_blocks)
        results, _ = unpack_binary(block_totals["answers"], _COUNT_RESULT_DTYPE)
        totals = np.ones(len(keys), np.uint32)
        totals[results["entry"]] = results["total"]
        return map_fn(block, fingerprints, totals[key_indices])

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        raw_text().alias("text"),
    )
    keyed_docs = keyed_docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(num_blocks)).cast("int")
    )
    blocks = _group_round_robin(keyed_docs, "block", num_blocks)
    partial_counts = blocks.applyInArrow(
        count_block_keys,
        "bucket int, block int, first_entry long, keys binary, counts binary",
    )
    global_counts = _group_round_robin(
        partial_counts, "bucket", num_blocks
    ).applyInArrow(sum_bucket_counts, "block int, answers binary")
    return blocks.cogroup(
        _group_round_robin(global_counts, "block", num_blocks)
    ).applyInArrow(map_block, schema)


def choose_block_size(corpus_bytes: int) -> int:
    """Return the bytes of text per block: the minimum for corpora up to about 200 GB, the maximum from about 20 TB.

    There are as many buckets as blocks. With small blocks, a large corpus would leave a single fingerprint in each
    packed row, and a fingerprint present in every block would skew its bucket.
    """
    return min(
        max(math.isqrt(_ROW_TEXT_BYTES * corpus_bytes), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES,
    )


def _group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Assign equal-sized groups to partitions round-robin. Hash partitioning would triple the load of some tasks."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, group_col).groupBy(group_col)


def _bucket_distinct_keys(
    fingerprints: Fingerprints, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct keys sorted by bucket and key, their bucket ids, and each fingerprint's key index."""
    unique_indices, codes = factorize(fingerprints.keys)
    bucket_ids = (fingerprints.routes[unique_indices] >> 32) * num_buckets >> 32
    sorted_pairs = np.sort(
        bucket_ids.view(np.int64) << 32 | np.arange(len(unique_indices))
    )
    order = sorted_pairs & 0xFFFFFFFF
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    return (
        fingerprints.keys[unique_indices[order]],
        sorted_pairs >> 32,
        inverse_order[codes],
    )

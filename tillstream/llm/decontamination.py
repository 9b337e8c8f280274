"""Benchmark contamination detection using greedy string tiling, which also matches reordered text.

A seed is an n-gram of `min_match` terms. A single pass uses a bounded-size Bloom filter to reduce each document to the
excerpt that benchmark seeds may cover. Excerpts are joined to items on their seeds, and each candidate pair that could
reach the threshold is tiled. No text is shuffled, and the benchmark is an ordinary table of any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    build_coverage_mask,
    to_list_array,
    split_batches,
    make_text_udf,
)
from tillstream.llm.documents import (
    filter_by_row_keys,
    materialize_with_row_ids,
    text_key,
    valid_text,
)
from tillstream.llm.tiling import find_greedy_tiles
from tillstream.llm.words import RollingHash, split_terms
from tillstream.operators.joins import join_aggregate
from tillstream.scratch import truncate_lineage

# Log2 of the Bloom filter's maximum size in 64-bit words (32 MB). Overfilling it only raises the false positive rate.
_MAX_FILTER_BITS = 22


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.6
) -> DataFrame:
    """Flag documents whose tiles of `min_match` or more terms cover at least `min_coverage` of a benchmark item.

    `benchmark` has the columns `item_id` and `text`. Terms are lowercased runs of letters and digits, so matching
    ignores case, spacing and punctuation. Items with fewer than `min_match` terms never match.

    Returns one row per input row: `doc_id`, `contaminated`, `n_items` (the number of matched items), and the `item_id`,
    `coverage` and `tiles` of the match with the highest coverage, with ties broken by smallest id. Term positions are
    zero-based. For clean documents the last three columns are null, 0 and empty.

    Null text is treated as empty and is clean. Texts are never truncated. Rows of both tables are evaluated
    independently, even with null or duplicate ids. Other columns are ignored. An empty corpus returns no rows, and
    an empty benchmark marks all documents as clean.
    """
    excerpts, matches = _find_contamination(docs, benchmark, min_match, min_coverage)
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles"))
    matches_by_row = matches.groupBy("row").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return excerpts.join(matches_by_row, "row", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id AS item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.tiles, array()) AS tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.6
) -> DataFrame:
    """Drop the rows that `mark_contamination` flags, preserving all input columns."""
    _, matches = _find_contamination(docs, benchmark, min_match, min_coverage)
    return filter_by_row_keys(docs, matches, "anti")


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return an excerpt for each document `row`, and the excerpt-item pairs that reach `min_coverage`."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("a tile needs a term, and the coverage must lie in (0, 1]")
    items = _prepare_benchmark_items(benchmark, min_match, min_coverage)
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items.selectExpr("explode(seeds) AS seed"))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        valid_text().alias("text"),
    )
    schema = "doc_id long, text_key long, seeds array<long>, positions array<long>, excerpt array<long>"
    excerpts = texts.mapInArrow(
        partial(_extract_excerpts, seed_filter=seed_filter, min_match=min_match), schema
    )
    excerpts = materialize_with_row_ids(excerpts)

    hits = excerpts.selectExpr("row", "explode(array_distinct(seeds)) AS seed").join(
        _select_probe_seeds(items, min_match), "seed"
    )
    candidates = (
        hits.groupBy("row", "item", "hits_needed")
        .count()
        .where("count >= hits_needed")
        .select("row", "item")
    )
    candidates = candidates.join(excerpts, "row").join(
        items.select("item", "item_id", "terms", "needed"), "item"
    )
    # Rebalance before tiling to avoid skew: a single item may appear in a third of all documents.
    tiled = candidates.hint("rebalance").select(
        "*", _match_tiles(min_match).alias("tiles"), F.size("terms").alias("n_terms")
    )
    tiled = truncate_lineage(
        tiled.select(
            "row", "doc_id", "text_key", "item_id", "n_terms", "needed", "tiles"
        )
    )
    num_covered = F.aggregate(
        "tiles", F.lit(0).cast("long"), lambda acc, tile: acc + tile["length"]
    )
    return excerpts, tiled.where(num_covered >= F.col("needed")).withColumn(
        "coverage", num_covered / F.col("n_terms")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each `item` with its hashed `terms` and `seeds`, and the number of terms tiles must cover (`needed`)."""

    def hash_items(texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        hashes, (starts, offsets) = terms.hashes(), terms.windows(min_match)
        seeds = RollingHash(hashes).of(starts, min_match)
        fields = [
            to_list_array(hashes.view(np.int64), terms.offsets),
            to_list_array(seeds.view(np.int64), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "seeds"])

    hashed = make_text_udf(
        hash_items, "struct<terms: array<long>, seeds: array<long>>"
    )(valid_text())
    items = benchmark.select("item_id", hashed.alias("hashed")).select(
        "item_id", "hashed.*"
    )
    items = items.withColumn(
        "needed", F.ceil(F.size("terms") * min_coverage * (1 - 1e-12)).cast("int")
    )
    return materialize_with_row_ids(items).withColumnRenamed("row", "item")


def _select_probe_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Select the seeds to use as join keys for each `item`, and the `hits_needed` to reach its coverage threshold.

    Items often share boilerplate, which would join them all to every document containing it. So an item's most frequent
    seeds are excluded, as long as they cannot reach the threshold on their own. They still count during tiling.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    seed_frequencies = seeds.groupBy("seed").agg(F.count("*").alias("sharing"))
    by_item = join_aggregate(seeds, seed_frequencies, ["seed"]).groupBy(
        "item", "needed"
    )
    by_item = by_item.agg(
        F.sort_array(F.collect_list(F.struct("start", "seed", "sharing"))).alias(
            "seeds"
        )
    )
    by_item = by_item.withColumn(
        "sharing", F.concat(F.array_repeat(F.lit(0), min_match - 1), "seeds.sharing")
    )
    # For each term, take the highest frequency among the seeds that cover it.
    max_frequencies = F.transform(
        "sharing", lambda _, i: F.array_max(F.slice("sharing", i + 1, min_match))
    )
    ranked = by_item.withColumn("ranked", F.sort_array(max_frequencies, asc=False))
    ranked = ranked.withColumn("cutoff", F.element_at("ranked", F.col("needed")))
    return ranked.selectExpr(
        "item",
        f"ceil((needed - array_position(ranked, cutoff) + 1) / {min_match}) AS hits_needed",
        "filter(seeds, seed -> seed.sharing <= cutoff).seed AS probes",
    ).select("item", "hits_needed", F.explode("probes").alias("seed"))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's high bits select a word, and its low bits select three bits to set."""
    index_bits = min(seeds.count().bit_length() + 1, _MAX_FILTER_BITS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    nonzero_words = (
        seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.bit_or(F.expr(mask)))
        .toArrow()
    )
    bloom_filter = np.zeros(2**index_bits, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    words = bloom_filter[
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    hit_indices = np.flatnonzero(words >> (seeds & 63) & 1)
    for shift in (6, 12):
        hit_indices = hit_indices[
            words[hit_indices] >> (seeds[hit_indices] >> shift & 63) & 1 == 1
        ]
    return hit_indices


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], seed_filter: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    """Extract each document's seeds that pass the Bloom filter, and the positions and hashes of the terms they cover."""
    for batch in split_batches(batches):
        terms = split_terms(batch["text"])
        hashes, (starts, _) = terms.hashes(), terms.windows(min_match)
        seeds = RollingHash(hashes).of(starts, min_match)
        hit_indices = _probe_bloom_filter(seed_filter.value, seeds)
        covered_indices = np.flatnonzero(
            build_coverage_mask(starts[hit_indices], min_match, len(hashes))
        )
        offsets = covered_indices.searchsorted(terms.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "seeds": to_list_array(
                    seeds[hit_indices].view(np.int64),
                    starts[hit_indices].searchsorted(terms.offsets),
                ),
                "positions": to_list_array(
                    covered_indices - np.repeat(terms.offsets[:-1], np.diff(offsets)),
                    offsets,
                ),
                "excerpt": to_list_array(
                    hashes[covered_indices].view(np.int64), offsets
                ),
            }
        )


def _match_tiles(min_match: int) -> Column:
    """Return the tiles that match an item's `terms` to a document's `excerpt`, sorted by position in the item."""

    @F.arrow_udf("array<struct<item_start: long, doc_start: long, length: long>>")
    def tile_pairs(
        items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tiles = []
        for row in zip(items, excerpts, positions):
            item, excerpt, doc_positions = (scalar.values.to_numpy() for scalar in row)
            # Insert a sentinel that matches no term hash wherever terms were skipped, so that no tile spans a gap.
            gaps = np.flatnonzero(np.diff(doc_positions) > 1) + 1
            excerpt, doc_positions = np.insert(excerpt, gaps, 0), np.insert(
                doc_positions, gaps, 0
            )
            pair_tiles = find_greedy_tiles(
                item.view(np.uint64), excerpt.view(np.uint64), min_match
            )
            tiles.append(
                [
                    (item_start, doc_positions[excerpt_start], length)
                    for item_start, excerpt_start, length in sorted(pair_tiles)
                ]
            )
        return pa.array(
            tiles,
            pa.list_(
                pa.struct(
                    dict.fromkeys(["item_start", "doc_start", "length"], pa.int64())
                )
            ),
        )

    return tile_pairs("terms", "excerpt", "positions")

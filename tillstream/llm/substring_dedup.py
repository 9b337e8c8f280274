"""Corpus-wide substring deduplication using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.arrays import (
    build_coverage_mask,
    to_list_array,
    counts_to_offsets,
    pack_binary,
    ranges,
)
from tillstream.llm.census import map_with_global_counts
from tillstream.llm.words import SECOND_BASE, RollingHash, Words, split_words

_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input, and all occurrences are removed, including the first. The hash collision probability is below 2e-12 per
    window. `block_bytes` sets how much text a task holds at once (6 to 64 MB by default) and does not affect the result.

    Returns one row per input row: `doc_id`; the remaining `text`, with its spacing preserved; the original `n_words`;
    `n_removed`; and the maximal `removed` intervals as zero-based word positions, with `end` exclusive.

    Null text is treated as empty, and text shorter than one window is unchanged. Text is never truncated. Duplicate
    rows match each other, so all their windows are removed. `doc_id` is only passed through and may be null or
    non-unique. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    return map_with_global_counts(
        docs,
        partial(_WindowHashes, width=window),
        _deduplicate_block,
        _SCHEMA,
        block_bytes=block_bytes,
    )


class _WindowHashes:
    """Two independent rolling hashes for each word window in a block of texts."""

    def __init__(self, texts: pa.ChunkedArray, width: int):
        self.width, self.words = width, split_words(texts)
        self.starts, _ = self.words.windows(width)
        hashes = self.words.hashes()
        self.keys = RollingHash(hashes).of(self.starts, width)
        self.routes = RollingHash(hashes, SECOND_BASE).of(self.starts, width)


def _deduplicate_block(
    block: pa.Table, windows: _WindowHashes, totals: np.ndarray
) -> pa.Table:
    words = windows.words
    starts, ends = _find_removed_intervals(
        build_coverage_mask(
            windows.starts[totals > 1], windows.width, len(words.starts)
        ),
        words.offsets,
    )
    doc_indices = words.offsets.searchsorted(starts, "right") - 1
    doc_offsets = words.offsets[doc_indices]
    intervals = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": _remove_intervals(words, doc_indices, starts, ends),
            "n_words": words.counts,
            "n_removed": np.bincount(doc_indices, ends - starts, len(block)).astype(
                np.int64
            ),
            "removed": to_list_array(intervals, starts.searchsorted(words.offsets)),
        }
    )


def _find_removed_intervals(
    is_removed: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of maximal runs of removed words, split at document boundaries."""
    continues_run = np.zeros(len(is_removed) + 1, bool)
    continues_run[1:-1] = is_removed[:-1] & is_removed[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(is_removed & ~continues_run[:-1]),
        np.flatnonzero(is_removed & ~continues_run[1:]) + 1,
    )


def _remove_intervals(
    words: Words, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word intervals and their trailing whitespace removed."""
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends], text_ends[doc_indices]
        )
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[ranges(byte_starts, byte_lengths)] = keep_mask[text_ends] = False
    output_lengths = (
        text_ends
        - words.text_starts[:-1]
        - np.bincount(doc_indices, byte_lengths, len(text_ends)).astype(np.int64)
    )
    return pack_binary(words.data[keep_mask], counts_to_offsets(output_lengths)).view(
        pa.string()
    )

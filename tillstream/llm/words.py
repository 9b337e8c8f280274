"""Vectorized tokenization and hashing of text batches, operating directly on Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    unpack_binary,
)

# Lookup tables marking the bytes that can be part of a word and of a term, respectively.
_WORD_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_TERM_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 prefix and encoded length of Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Odd multipliers for two independent rolling hashes.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a permutation of 64-bit values in which every bit affects all others."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are byte ranges of `data`, in which each text is newline-terminated."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_row_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return hash_ranges(self.data, self.starts, self.lengths)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of every `width`-word n-gram within a text, and per-text offsets into them."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], counts), counts_to_offsets(counts)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize on ASCII whitespace, without normalization. `texts` must not contain nulls."""
    data, text_starts = _build_text_buffer(texts)
    return _build_words(
        data, text_starts, np.frombuffer(data.translate(_WORD_BYTES), bool)
    )


def split_terms(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize into lowercase alphanumeric terms, ignoring differences in case, spacing and punctuation."""
    data, text_starts = _build_text_buffer(pc.utf8_lower(texts))
    token_mask = np.frombuffer(data.translate(_TERM_BYTES), bool)
    byte_values = np.frombuffer(data, np.uint8)
    for prefix, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(byte_values == prefix[0])
        positions = positions[byte_values[positions + len(prefix) - 1] == prefix[-1]]
        token_mask[positions[:, None] + np.arange(length)] = False
    return _build_words(data, text_starts, token_mask)


def _build_text_buffer(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[bytearray, np.ndarray]:
    """Concatenate the texts, each newline-terminated, and pad with spaces so that 8-byte reads stay in bounds."""
    data, text_starts = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n"), np.uint8
    )
    return bytearray().join([data.data, b" " * 8]), text_starts


def _build_words(
    data: bytearray, text_starts: np.ndarray, token_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return Words(
        np.frombuffer(data, np.uint8),
        text_starts,
        starts,
        ends - starts,
        starts.searchsorted(text_starts),
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, tail_chunk_counts)
    chunk_offsets = 8 * ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts[range_indices] + chunk_offsets, lengths[range_indices] - chunk_offsets
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


class RollingHash:
    """Karp-Rabin hashes `sum(token[start + i] * base ** i)` modulo 2 ** 64, in constant time for any window."""

    def __init__(self, tokens: np.ndarray, base: int = BASE):
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._inverse_powers = np.full(
            len(tokens), pow(base, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + width] - self._sums[starts]) * self._inverse_powers[
            starts
        ]

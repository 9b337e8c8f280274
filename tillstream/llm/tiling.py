"""Running Karp-Rabin greedy string tiling (Wise, 1993) for a pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from tillstream.llm.arrays import counts_to_offsets
from tillstream.llm.words import RollingHash


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Find non-overlapping matches of at least `min_match` tokens between `pattern` and `text`, longest first.

    Returns `(pattern_start, text_start, length)` for each tile. Ties are broken by earliest start. The search length
    halves on each pass, so short seeds are only matched against tokens not covered by longer tiles, which keeps
    repetitive texts cheap to process.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match and pattern_unmarked.sum() >= min_match:
        matches = sorted(
            _find_maximal_matches(
                _hash_unmarked_windows(pattern, pattern_unmarked, search_length),
                _hash_unmarked_windows(text, text_unmarked, search_length),
            )
        )
        while matches:
            negated_extension, pattern_start, text_start = heapq.heappop(matches)
            length = search_length - negated_extension
            pattern_mask = pattern_unmarked[pattern_start:][:length]
            text_mask = text_unmarked[text_start:][:length]
            unmarked = pattern_mask & text_mask
            if unmarked.all():
                pattern_mask[:] = text_mask[:] = False
                tiles.append((pattern_start, text_start, length))
                continue
            # This match overlaps an existing tile. Requeue any unmarked segments that are still long enough.
            for start, end in (
                np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_length:
                    heapq.heappush(
                        matches,
                        (
                            search_length - (end - start),
                            pattern_start + start,
                            text_start + start,
                        ),
                    )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> dict[int, int]:
    """Return the Karp-Rabin hash of each window of `length` unmarked tokens, keyed by start position."""
    marked_prefix_sums = counts_to_offsets(~unmarked)
    starts = np.flatnonzero(marked_prefix_sums[length:] == marked_prefix_sums[:-length])
    return dict(zip(starts.tolist(), RollingHash(tokens).of(starts, length).tolist()))


def _find_maximal_matches(
    pattern_seeds: dict[int, int], text_seeds: dict[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-extension, pattern_start, text_start)` for each maximal run of matching seeds.

    `extension` is the number of tokens by which the match exceeds the seed length.
    """
    text_starts_by_seed = defaultdict(list)
    for start, seed in text_seeds.items():
        text_starts_by_seed[seed].append(start)

    def seeds_match(pattern_start: int, text_start: int) -> bool:
        return pattern_start in pattern_seeds and pattern_seeds[
            pattern_start
        ] == text_seeds.get(text_start)

    for pattern_start, seed in pattern_seeds.items():
        for text_start in text_starts_by_seed.get(seed, ()):
            if not seeds_match(pattern_start - 1, text_start - 1):
                extension = 0
                while seeds_match(
                    pattern_start + extension + 1, text_start + extension + 1
                ):
                    extension += 1
                yield -extension, pattern_start, text_start

"""Segmentation lattices for tokens under a unigram subword vocabulary (Kudo, 2018)."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import counts_to_row_indices, lookup_indices, unpack_binary


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored in a byte-level trie, with their natural log probabilities.

    `steps[n]` is the transition into node `n + 1`, encoded as `256 * parent + byte`. `spelled[n]` is the ID of the
    piece that ends at that node, or -1 if there is none.
    """

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray
    steps: np.ndarray
    spelled: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalising positive piece `weights`. A leading space marks the start of a word.

        Missing single bytes are added with the smallest weight, so that any text can be segmented.
        """
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        nodes, piece_id_by_node = {}, {}
        for piece_id, piece in enumerate(weights):
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            piece_id_by_node[node] = piece_id
        probabilities = np.array(list(weights.values())) / sum(weights.values())
        piece_ids = np.array(
            [piece_id_by_node.get(node, -1) for node in nodes.values()]
        )
        return cls(
            tuple(weights), np.log(probabilities), np.array(list(nodes)), piece_ids
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file. Only the calling process needs access to the file.

        Unigram model scores are log probabilities. BPE model scores are integer frequency ranks, which are converted
        to probabilities using Zipf's law. Pieces that span multiple words are skipped.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        scores_are_ranks = (scores == scores.round()).all()
        raw_weights = (
            1 / (1 + (-scores).argsort(kind="stable").argsort())
            if scores_are_ranks
            else np.exp(scores)
        )
        weights = defaultdict(float)
        for piece, weight in zip(model.id_to_piece(ids), raw_weights):
            if "▁" not in piece[1:]:
                weights[piece.replace("▁", " ").encode()] += weight
        return cls.of(weights)


class Lattice:
    """Segmentation lattice for a batch of tokens: nodes are byte boundaries and edges are piece occurrences.

    A boundary that no piece spans lies on every path, so these cut points split the lattice into independent
    sublattices. The forward and backward passes process all sublattices together, one byte position at a time, so
    text without spaces is as cheap to process as separate words.
    """

    def __init__(self, tokens: pa.Array, vocabulary: Vocabulary):
        data, offsets = unpack_binary(tokens, np.uint8)
        token_indices = counts_to_row_indices(np.diff(offsets))
        starts, lengths, piece_ids = _find_piece_occurrences(
            data, offsets[1:][token_indices], vocabulary
        )
        n_opened, n_closed = (
            np.bincount(starts + shift, minlength=len(data) + 1)
            for shift in (1, lengths)
        )
        cut_points = np.flatnonzero(np.cumsum(n_opened - n_closed) == 0)
        byte_sublattices = counts_to_row_indices(np.diff(cut_points))
        sublattice_ids = np.arange(len(cut_points) - 1)
        self._tokens = len(tokens)
        self._owners = token_indices[cut_points[:-1]]

        positions = starts - cut_points[byte_sublattices[starts]]
        order = np.sort(positions << 32 | np.arange(len(positions))) & 0xFFFFFFFF
        starts = starts[order]
        self._stretches = byte_sublattices[starts]
        self._pieces = piece_ids[order]
        # A sublattice of n bytes has n + 1 boundaries.
        self._sources = starts + self._stretches
        self._targets = self._sources + lengths[order]
        self._firsts = cut_points[:-1] + sublattice_ids
        self._lasts = cut_points[1:] + sublattice_ids
        self._boundaries = len(data) + len(sublattice_ids)
        edge_offsets = [0, *np.cumsum(np.bincount(positions)).tolist()]
        self._by_position = list(map(slice, edge_offsets, edge_offsets[1:]))

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's probability, summed over all its segmentations."""
        return np.bincount(
            self._owners,
            self._forward(log_probabilities[self._pieces])[self._lasts],
            self._tokens,
        )

    def expected_uses(
        self, log_probabilities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the token frequencies in `counts`."""
        weights = log_probabilities[self._pieces]
        alpha = self._forward(weights)
        beta = self._backward(weights)
        log_post = (
            alpha[self._sources]
            + weights
            + beta[self._targets]
            - alpha[self._lasts][self._stretches]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_post) * counts[self._owners][self._stretches],
            len(log_probabilities),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        alpha = np.full(self._boundaries, -np.inf)
        alpha[self._firsts] = 0
        for edges in self._by_position:
            targets = self._targets[edges]
            alpha[targets] = np.logaddexp(
                alpha[targets], alpha[self._sources[edges]] + weights[edges]
            )
        return alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        beta = np.full(self._boundaries, -np.inf)
        beta[self._lasts] = 0
        for edges in reversed(self._by_position):
            np.logaddexp.at(
                beta, self._sources[edges], beta[self._targets[edges]] + weights[edges]
            )
        return beta


def _find_piece_occurrences(
    data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the start, length and ID of every piece in `data`, walking the trie from each byte up to `ends`."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = []
    for length in count(1):
        transitions = lookup_indices(
            256 * nodes + data[starts + length - 1], vocabulary.steps
        ).astype(np.int64)
        starts = starts[transitions >= 0]
        transitions = transitions[transitions >= 0]
        piece_ids = vocabulary.spelled[transitions]
        terminal = np.flatnonzero(piece_ids >= 0)
        matches.append(
            (starts[terminal], np.full(len(terminal), length), piece_ids[terminal])
        )
        active = np.flatnonzero(starts + length < ends[starts])
        if not len(active):
            return [np.concatenate(column) for column in zip(*matches)]
        starts = starts[active]
        nodes = transitions[active] + 1

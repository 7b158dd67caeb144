"""Word segmentation lattices over a fixed subword vocabulary, with marginalisation over their paths.

Each word is prefixed with a space, as in SentencePiece. The lattice operates on UTF-8 bytes, and every single
byte is a piece, so each word has at least one path. See Kudo, "Subword regularization" (ACL 2018).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from adfunnel.llm.arrays import (
    get_bytes_and_offsets,
    offsets_to_row_indices,
    slice_by_weight,
    row_sums,
)

MAX_LATTICE_BYTES = 1 << 17
NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their probabilities, indexed by a trie.

    ``_steps[i]`` is the transition ``256 * state + byte`` into state ``i + 1``, whose piece id is ``_piece_at[i]``.
    """

    pieces: list[bytes]
    probabilities: np.ndarray
    _steps: pd.Index
    _piece_at: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalising positive weights. Missing single-byte pieces get the minimum weight."""
        min_weight = min(weights.values())
        weights = {**{bytes([byte]): min_weight for byte in range(256)}, **weights}
        transitions, state_piece_ids = {}, []
        for piece_id, piece in enumerate(weights):
            state = 0
            for byte in piece:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            state_piece_ids.extend(
                [NO_PIECE] * (len(transitions) - len(state_piece_ids))
            )
            state_piece_ids[state - 1] = piece_id
        raw_weights = np.array(list(weights.values()))
        return cls(
            list(weights),
            raw_weights / raw_weights.sum(),
            pd.Index(list(transitions)),
            np.array(state_piece_ids, np.int32),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the pieces and scores of a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integer merge ranks, where more frequent
        pieces rank earlier; these are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        scores_are_ranks = np.all(scores == np.round(scores))
        weights = (
            1 / (1 + np.minimum(np.abs(scores), len(piece_ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        pieces = [
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
            for piece_id in piece_ids
        ]
        return cls.of(dict(zip(pieces, weights)))

    def matches(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[k - 1, i]`` is the id of the piece matching ``data[i - k : i]``, or ``NO_PIECE``."""
        rows = []
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(positions):
            transitions = self._steps.get_indexer(256 * states + data[positions])
            positions = positions[transitions >= 0] + 1
            transitions = transitions[transitions >= 0]
            rows.append(np.full(len(data) + 1, NO_PIECE, np.int32))
            rows[-1][positions] = self._piece_at[transitions]
            positions, states = (
                positions[positions < len(data)],
                transitions[positions < len(data)] + 1,
            )
        return np.array(rows)


class Lattice:
    """The forward algorithm in log space, vectorised over a batch of words.

    ``_joints`` holds the cut vertices: nodes that no piece spans, so every path visits them and the sum over paths
    factorises there. All segments between cut vertices are processed in parallel, one byte at a time. Even a very
    long word therefore needs few iterations, unless its pieces overlap throughout.
    """

    def __init__(
        self, words: pa.BinaryArray, vocabulary: Vocabulary, log_weights: np.ndarray
    ):
        data, word_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(b" ", words, b"")
        )
        self._matches = vocabulary.matches(data)
        self._joints = _joints(self._matches, word_offsets)
        self._word_bounds = np.searchsorted(self._joints, word_offsets)
        self._log_weights = np.append(log_weights, -np.inf)
        self._forward = np.zeros(len(data) + 1)
        for depth, nodes in self._fronts():
            log_probs = self._edges(depth, nodes)[-1]
            max_log_prob = log_probs.max(axis=0)
            self._forward[nodes] = max_log_prob + np.log(
                np.exp(log_probs - max_log_prob).sum(axis=0)
            )

    def log_marginals(self) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all of its segmentations."""
        return row_sums(self._forward[self._joints[1:]], self._word_bounds)

    def add_expected_uses(
        self, expected_counts: np.ndarray, word_counts: np.ndarray
    ) -> None:
        """Add each piece's expected count to ``expected_counts`` in place by propagating word counts backwards."""
        node_counts = np.zeros(len(self._forward))
        node_counts[self._joints[1:]] = word_counts[
            offsets_to_row_indices(self._word_bounds)
        ]
        for depth, nodes in self._fronts(backwards=True):
            sources, piece_ids, log_probs = self._edges(depth, nodes)
            edge_counts = node_counts[nodes] * np.exp(log_probs - self._forward[nodes])
            node_counts[sources] += edge_counts[: len(sources)]
            np.add.at(expected_counts, piece_ids.ravel(), edge_counts.ravel())

    def _fronts(self, backwards: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth with the nodes at that offset from the start of their segment."""
        lengths = np.diff(self._joints)
        order = np.argsort(lengths, kind="stable")
        starts = self._joints[order]
        lengths = lengths[order]
        depths = range(1, lengths[-1] + 1)
        for depth in reversed(depths) if backwards else depths:
            yield depth, starts[lengths.searchsorted(depth) :] + depth

    def _edges(
        self, depth: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return edges into ``nodes`` by piece length: sources (except cut vertices), piece ids and log path sums."""
        piece_ids = self._matches[:depth].take(nodes, axis=1)
        sources = nodes - np.arange(1, min(depth, len(piece_ids) + 1))[:, None]
        log_probs = self._log_weights[piece_ids]
        log_probs[: len(sources)] += self._forward[sources]
        return sources, piece_ids, log_probs


def _joints(matches: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    nodes = np.arange(matches.shape[1])
    max_piece_lengths = (
        (matches != NO_PIECE) * np.arange(1, len(matches) + 1, dtype=np.int16)[:, None]
    ).max(axis=0)
    suffix_min_source = np.minimum.accumulate((nodes - max_piece_lengths)[::-1])[::-1]
    is_cut_vertex = np.append(suffix_min_source[1:] >= nodes[:-1], True)
    is_cut_vertex[word_offsets] = True
    return np.flatnonzero(is_cut_vertex)


def build_lattices(
    words: pa.BinaryArray, vocabulary: Vocabulary, log_weights: np.ndarray
) -> Iterator[tuple[slice, Lattice]]:
    """Split ``words`` into chunks of bounded size and yield each chunk's slice and lattice."""
    for chunk in slice_by_weight(
        pc.binary_length(words).to_numpy() + 2, MAX_LATTICE_BYTES
    ):
        yield chunk, Lattice(words[chunk], vocabulary, log_weights)

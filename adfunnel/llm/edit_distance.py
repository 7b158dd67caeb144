"""Candidate filtering and verification for finding lines within a small edit distance of each other.

Segmentation and substring selection follow Li et al., "Pass-Join" (VLDB 2012). Verification follows Hyyrö,
"A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (Nordic J. Computing 2003).
Edit distances and lengths are measured in code points.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.arrays import (
    GOLDEN_RATIO_64,
    RangeHasher,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
)

# A single edit removes at most two character bigrams and adds at most two.
PAIRS_PER_EDIT = 4


@dataclass(frozen=True)
class Lines:
    """A batch of lines stored as a flat array of code points with line offsets."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array) -> "Lines":
        code_points = np.frombuffer(
            str(get_bytes_and_offsets(lines)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        return cls(code_points, lengths_to_offsets(pc.utf8_length(lines).to_numpy()))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.points[self.bounds[index] : self.bounds[index + 1]]

    def parities(self) -> np.ndarray:
        """Return a 64-bit parity signature per line, where each bigram flips one bit. Lines must be non-empty."""
        bigrams = (self.points[:-1].astype(np.uint64) << 32) | self.points[1:]
        prefix_xor = np.append(
            np.uint64(0),
            np.bitwise_xor.accumulate(np.uint64(1) << (mix64(bigrams) & 63)),
        )
        return prefix_xor[self.bounds[1:] - 1] ^ prefix_xor[self.bounds[:-1]]


@dataclass(frozen=True)
class EditDistanceRule:
    """Match rule allowing one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``."""

    max_edits: int = 2
    chars_per_edit: int = 10

    def __post_init__(self):
        if self.max_edits < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must be at least 0 and chars_per_edit at least 2"
            )

    def allowed(self, shorter_length: np.ndarray) -> np.ndarray:
        return np.minimum(shorter_length // self.chars_per_edit, self.max_edits)

    def keys(
        self, lines: pa.Array, split_points: pa.ListArray | None = None
    ) -> pa.ListArray:
        """Return each line's blocking keys: odd hashes for its segments and even hashes for its probe substrings.

        A line that allows ``k`` edits has ``k + 1`` segments, so at least one appears unchanged in any matching line
        of equal or greater length. The two lines then share a key, ignoring the lowest bit. Each key includes the
        segment index and the shorter line's length. Lines that allow no edits have no keys.

        Segments have equal length unless per-line ``split_points`` from ``telling_cuts`` are given. There are no
        false negatives between two lines with the same split points, regardless of their values.
        """
        batch = Lines.of(lines)
        hasher = RangeHasher(batch.points)
        lengths = np.diff(batch.bounds)
        probes = list(self._probes())
        keys = np.zeros((len(probes), len(lines)), np.uint64)
        has_key = np.zeros((len(probes), len(lines)), bool)
        split_matrix = (
            None
            if split_points is None
            else split_points.flatten().to_numpy().reshape(len(lines), self.max_edits)
        )
        for row, (edits, length_diff, segment, shift) in enumerate(probes):
            has_key[row] = self.allowed(lengths - length_diff) == edits
            shorter_lengths, base_offsets = (
                lengths[has_key[row]] - length_diff,
                batch.bounds[:-1][has_key[row]] + shift,
            )
            line_splits = None if split_matrix is None else split_matrix[has_key[row]]
            hashes = hasher(
                *(
                    base_offsets
                    + _segment_start(boundary, edits, shorter_lengths, line_splits)
                    for boundary in (segment, segment + 1)
                )
            )
            segment_ids = (shorter_lengths * (self.max_edits + 1) + segment).astype(
                np.uint64
            )
            keys[row, has_key[row]] = (hashes + segment_ids * GOLDEN_RATIO_64) << 1 | (
                length_diff == shift == 0
            )
        return to_list_array(
            keys.T[has_key.T].view(np.int64), lengths_to_offsets(has_key.sum(axis=0))
        )

    def telling_cuts(self, lines: Sequence[np.ndarray]) -> np.ndarray:
        """Return ``max_edits`` increasing split points that spread the lines' mismatches evenly across segments."""
        min_length = min(map(len, lines))
        code_points = np.array([line[:min_length] for line in lines])
        cumulative_diffs = (code_points[1:] != code_points[:-1]).sum(axis=0).cumsum()
        ordinals = np.arange(1, self.max_edits + 1)
        positions = (
            cumulative_diffs.searchsorted(
                cumulative_diffs[-1] * ordinals / (self.allowed(min_length) + 1)
            )
            + 1
        )
        return np.maximum.accumulate(np.maximum(positions - ordinals, 0)) + ordinals

    def _probes(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield (allowed edits, length difference, segment index in the shorter line, shift) for each probe.

        Shifts are bounded because at least one unchanged segment has no more edits than segments on either side.
        """
        for edits in range(1, self.max_edits + 1):
            for length_diff in range(edits + 1):
                for segment in range(edits + 1):
                    segments_after = edits - segment
                    for shift in range(
                        max(-segment, length_diff - segments_after),
                        min(segment, length_diff + segments_after) + 1,
                    ):
                        yield edits, length_diff, segment, shift


def _segment_start(
    segment: int, edits: int, lengths: np.ndarray, split_points: np.ndarray | None
) -> np.ndarray:
    """Return the start offset of ``segment`` in each line. Split points are clamped so that no segment is empty."""
    if split_points is None or not 0 < segment <= edits:
        return lengths * segment // (edits + 1)
    return np.minimum(split_points[:, segment - 1], lengths - (edits + 1 - segment))


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``."""
    longer, shorter = sorted((first, second), key=len, reverse=True)
    # A common prefix or suffix does not affect the distance. Each pass strips the prefix and reverses both sequences.
    for _ in range(2):
        prefix_length = int(np.append(longer[: len(shorter)] != shorter, True).argmax())
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    return len(longer) - len(shorter) <= max_distance and _is_within_banded_distance(
        longer.tolist(), shorter.tolist(), max_distance
    )


def _is_within_banded_distance(
    longer: list[int], shorter: list[int], max_distance: int
) -> bool:
    """Run Myers' bit-parallel algorithm on the ``2 * max_distance + 1`` diagonals a valid alignment can reach.

    The bit vectors hold a column's vertical deltas and shift down one row per column. ``distance`` tracks the
    diagonal that ends in the last cell. It never decreases, so the loop exits early once it exceeds the maximum.
    """
    band_mask = (2 << 2 * max_distance) - 1
    distance = len(longer) - len(shorter)
    last_diagonal = 1 << (max_distance + distance)
    # Distances above the first row of the DP table are initialised by mirroring those below it.
    v_neg = (1 << max_distance) - 1
    v_pos = band_mask ^ v_neg
    char_masks: dict[int, tuple[int, int]] = {}
    for column in range(-max_distance, len(shorter)):
        if column + max_distance < len(longer):
            mask, updated_at = char_masks.get(
                longer[column + max_distance], (0, column)
            )
            char_masks[longer[column + max_distance]] = (
                mask >> (column - updated_at) | 1 << 2 * max_distance,
                column,
            )
        if column >= 0:
            mask, updated_at = char_masks.get(shorter[column], (0, column))
            match_mask = mask >> (column - updated_at)
            diag_zero = (
                (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
            ) & band_mask
            distance += not diag_zero & last_diagonal
            if distance > max_distance:
                return False
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = diag_zero & v_pos
            v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
            v_neg = diag_zero >> 1 & h_pos
    return True

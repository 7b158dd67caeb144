"""Vectorised word splitting on the UTF-8 bytes of a batch of texts, without creating a Python object per word."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from adfunnel.llm.arrays import (
    RangeHasher,
    to_binary_array,
    get_bytes_and_offsets,
    slice_by_weight,
)

HASH_BATCH_BYTES = 1 << 19

_WHITESPACE_BYTES = set(string.whitespace.encode())
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}

# Each lookup table maps a byte to a class. A word is a maximal run of bytes with the same nonzero class.
NON_WHITESPACE_TABLE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte in _WORD_BYTES for byte in range(256))
ALPHANUMERIC_OR_SYMBOL_TABLE = bytes(
    1 if byte in _WORD_BYTES else 0 if byte == ord(" ") else 2 for byte in range(256)
)


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass(frozen=True)
class Words:
    """Word spans in a batch. Word ``w`` is ``data[starts[w]:ends[w]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes, lower: bool = True) -> "Words":
        """Split texts using a byte class table. ``lower`` lowercases ASCII only. Null texts have no words."""
        data, text_offsets = get_bytes_and_offsets(texts)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        classes = classify_bytes(data, table)
        is_boundary = np.zeros(len(data) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return cls(
            data,
            text_offsets[:-1],
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word, in chunks to bound memory: the intermediate arrays are many times the size of the text."""
        hashes = np.empty(len(self), np.uint64)
        for chunk in slice_by_weight(
            np.diff(self.starts, append=len(self.data)), HASH_BATCH_BYTES
        ):
            starts = self.starts[chunk]
            ends = self.ends[chunk]
            hashes[chunk] = RangeHasher(self.data[starts[0] : ends[-1]])(
                starts - starts[0], ends - starts[0]
            )
        return hashes

    def strings(self) -> pa.BinaryArray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(np.arange(0, 2 * len(self), 2))


class WordCache:
    """Memoises an expensive function per distinct word, caching results for up to ``max_bytes`` of words.

    The earliest words seen are never evicted. Frequent words tend to appear early, so they are usually cached.
    """

    def __init__(
        self, compute: Callable[[pa.BinaryArray], pa.Array], max_bytes: int = 8 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[n_cached:])]
        )
        n_retained = (
            int(
                np.searchsorted(
                    get_bytes_and_offsets(encoded.dictionary)[1],
                    self._max_bytes,
                    "right",
                )
            )
            - 1
        )
        self._words, self._results = (
            encoded.dictionary[:n_retained],
            results[:n_retained],
        )
        return results.take(encoded.indices[n_cached:])

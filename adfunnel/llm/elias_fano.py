"""Elias-Fano encoding of a sorted integer sequence, with constant-time random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are stored
verbatim. The high bits are unary-coded: value ``i`` sets bit ``(value >> low_bits) + i`` of a bit vector, so
decoding it is a select query for the ``i``-th set bit. See Vigna, "Quasi-succinct indices" (WSDM 2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256
# Header fields: value count, number of low bits, and size of the unary-coded high bits in bytes.
HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``samples`` holds the 32-bit position of every ``SELECT_STEP``-th set bit in ``high``."""

    count: int
    low_bits: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of fewer than 2**30 unsigned integers."""
        values = np.asarray(values, np.uint64)
        if len(values) >= 1 << 30 or np.any(values[1:] < values[:-1]):
            raise ValueError(
                "Elias-Fano coding needs fewer than 2**30 values in ascending order"
            )
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_bits = max(mean_gap.bit_length() - 1, 0)
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )[:, :low_bits]
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(positions.max(initial=-1) + 1, bool)
        unary[positions] = True
        samples = positions[::SELECT_STEP].astype("<u4")
        return cls(len(values), low_bits, samples, _pack_bits(low), _pack_bits(unary))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.decode(index, index + 1)[0])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the relevant part of the encoded data."""
        stop = self.count if stop is None else stop
        if start >= stop:
            return np.zeros(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(
            self.low, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return (high << self.low_bits) | (
            low << np.arange(self.low_bits, dtype=np.uint64)
        ).sum(axis=1)

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of set bits with ranks in ``[start, stop)`` by scanning between the nearest samples."""
        first_sample = start // SELECT_STEP
        last_sample = -(-stop // SELECT_STEP)
        start_bit = int(self.samples[first_sample])
        stop_bit = (
            int(self.samples[last_sample])
            if last_sample < len(self.samples)
            else 8 * len(self.high)
        )
        base_rank = first_sample * SELECT_STEP
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, stop_bit))[
                start - base_rank : stop - base_rank
            ]
        )

    def to_bytes(self) -> bytes:
        header = HEADER.pack(self.count, self.low_bits, len(self.high))
        return b"".join(
            [header, self.samples.tobytes(), self.high.tobytes(), self.low.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_bits, high_bytes = HEADER.unpack_from(data)
        samples = np.frombuffer(data, "<u4", -(-count // SELECT_STEP), HEADER.size)
        payload = np.frombuffer(data, np.uint8)[HEADER.size + samples.nbytes :]
        return cls(count, low_bits, samples, payload[high_bytes:], payload[:high_bytes])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]

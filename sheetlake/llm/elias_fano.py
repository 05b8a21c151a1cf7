"""Elias-Fano coding of non-decreasing integer sequences.

Each value's low bits are stored as they are, its high part as the position of
a one in a bit vector: about two bits plus log2(largest / count) per value.
The position of every 256th one is kept, so a single value is found by a short
scan from there.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEADER = struct.Struct("<QBQ")  # count, low bits, bytes of the high part


class EliasFano:
    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits = count, low_bits
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """`values`: non-decreasing unsigned 64-bit integers, perhaps none."""
        values = values.astype("<u8")
        n = len(values)
        largest = int(values[-1]) if n else 0
        low_bits = max(0, (largest // max(1, n)).bit_length() - 1)
        bits = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")[:, :low_bits]
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(
            n, low_bits, np.packbits(bits, bitorder="little"), np.packbits(high, bitorder="little"),
            ones[::SAMPLE].astype("<u4"),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.high))
        return header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_buffer(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        """The sequence stored at position `at`, and where its bytes end."""
        count, low_bits, high_bytes = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        parts = []
        for size in (-(-count * low_bits // 8), high_bytes, -(-count // SAMPLE) * 4):
            parts.append(np.frombuffer(data, np.uint8, size, at))
            at += size
        return cls(count, low_bits, parts[0], parts[1], parts[2].view("<u4")), at

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        low = np.zeros((self.count, 64), np.uint8)
        flat = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits)
        low[:, : self.low_bits] = flat.reshape(self.count, self.low_bits)
        lows = np.packbits(low, axis=1, bitorder="little").view("<u8").reshape(-1)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | lows

    def __getitem__(self, i: int) -> int:
        """Value `i`, without decoding the others."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        position = int(self.samples[i // SAMPLE])
        wanted = i % SAMPLE  # ones to pass after the sampled one
        byte = position // 8
        left = int(self.high[byte]) >> position % 8 << position % 8
        while left.bit_count() <= wanted:
            wanted -= left.bit_count()
            byte += 1
            left = int(self.high[byte])
        for _ in range(wanted):
            left &= left - 1
        high = byte * 8 + (left & -left).bit_length() - 1 - i
        first = i * self.low_bits
        span = self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes()
        low = int.from_bytes(span, "little") >> first % 8 & ((1 << self.low_bits) - 1)
        return high << self.low_bits | low

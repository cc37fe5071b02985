"""Elias-Fano coding of non-decreasing integers, with select.

Each value's low bits are stored as they are; the high bits are counted in unary in a bit
map holding one set bit a value. That takes about 2 + log2(largest / count) bits a value.
The position of every 256th set bit is kept, so that one value is read without decoding
the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_STEP = 256
_HEAD = struct.Struct("<QQB")


def _high_bits(high: np.ndarray) -> np.ndarray:
    bits = np.zeros(int(high[-1]) + len(high) + 1 if len(high) else 1, np.uint8)
    bits[high + np.arange(len(high))] = 1
    return bits


def encode(values: np.ndarray) -> bytes:
    """Code non-negative, non-decreasing 64-bit integers."""
    values = np.asarray(values, np.int64)
    n = len(values)
    if n and (values[0] < 0 or (np.diff(values) < 0).any()):
        raise ValueError("values must be non-negative and must not decrease")
    low = max(int(values[-1] // n).bit_length() - 1, 0) if n else 0
    bits = _high_bits(values >> low)
    samples = np.flatnonzero(bits)[::_STEP].astype("<u8")
    lows = ((values[:, None] >> np.arange(low)) & 1).astype(np.uint8)
    return b"".join([_HEAD.pack(n, len(bits), low), samples.tobytes(),
                     np.packbits(lows.ravel(), bitorder="little").tobytes(),
                     np.packbits(bits, bitorder="little").tobytes()])


class Sequence:
    """Reads a coded sequence in place."""

    def __init__(self, coded: bytes):
        self.n, self.n_bits, self.low = _HEAD.unpack_from(coded)
        raw = np.frombuffer(coded, np.uint8, offset=_HEAD.size)
        n_samples = -(-self.n // _STEP)
        self.samples = raw[:8 * n_samples].view("<u8")
        lows = -(-self.n * self.low // 8)
        self.lows = raw[8 * n_samples:8 * n_samples + lows]
        self.highs = raw[8 * n_samples + lows:]

    def __len__(self) -> int:
        return self.n

    def _low_bits(self, start: int, count: int) -> np.ndarray:
        first = start * self.low
        last = first + count * self.low
        bits = np.unpackbits(self.lows[first // 8:-(-last // 8)], bitorder="little")
        bits = bits[first % 8:first % 8 + count * self.low].reshape(count, self.low)
        return bits.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value, from the nearest kept position on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // _STEP]), i % _STEP
        byte, skip = at // 8, at % 8
        while True:
            bits = np.unpackbits(self.highs[byte:byte + 64], bitorder="little")[skip:]
            ones = np.flatnonzero(bits)
            if left < len(ones):
                at = byte * 8 + skip + int(ones[left])
                return (at - i << self.low) + int(self._low_bits(i, 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0

    def all(self) -> np.ndarray:
        """Every value."""
        ones = np.flatnonzero(np.unpackbits(self.highs, count=self.n_bits, bitorder="little"))
        return (ones - np.arange(self.n) << self.low) + self._low_bits(0, self.n)

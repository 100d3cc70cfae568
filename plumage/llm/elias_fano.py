"""Non-decreasing whole numbers in near-minimal space, with direct access by position.

Elias-Fano coding keeps the low bits of each number as they are and the high
bits as gaps in a bitmap: 2 bits and the low bits for each number.  The place of
every 1024th set bit is kept beside the bitmap, so any run of numbers is found
by reading a small part of it.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 1024
HEAD = "<QQB"
HEAD_SIZE = struct.calcsize(HEAD)


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing unsigned numbers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    high = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bitmap = np.zeros(int(high[-1]) + 1 if n else 0, np.uint8)
    bitmap[high] = 1
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    marks = high[::STEP].astype("<u8")
    return b"".join([
        struct.pack(HEAD, n, len(bitmap), low_bits), marks.tobytes(),
        np.packbits(bitmap, bitorder="little").tobytes(),
        np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()])


class EliasFano:
    """Reads coded numbers."""

    def __init__(self, data: bytes):
        self.n, bits, self.low_bits = struct.unpack_from(HEAD, data)
        marks = -(-self.n // STEP)
        self.marks = np.frombuffer(data, "<u8", marks, HEAD_SIZE)
        start = HEAD_SIZE + 8 * marks
        self.high = np.frombuffer(data, np.uint8, -(-bits // 8), start)
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), start + len(self.high))

    def __len__(self) -> int:
        return self.n

    def select(self, start: int, stop: int) -> np.ndarray:
        """The numbers at positions ``start`` to ``stop``, the latter left out."""
        stop = min(stop, self.n)
        if start >= stop:
            return np.zeros(0, np.uint64)
        first = start // STEP
        begin = int(self.marks[first])
        after = -(-stop // STEP)
        end = int(self.marks[after]) if after < len(self.marks) else len(self.high) * 8
        bits = np.unpackbits(self.high[begin // 8: -(-end // 8)], bitorder="little")
        bits[: begin % 8] = 0
        places = np.flatnonzero(bits)[start - first * STEP: stop - first * STEP] + begin // 8 * 8
        high = (places - np.arange(start, stop)).astype(np.uint64) << np.uint64(self.low_bits)
        from_bit, to_bit = start * self.low_bits, stop * self.low_bits
        low = np.unpackbits(self.low[from_bit // 8: -(-to_bit // 8)], bitorder="little")
        low = low[from_bit % 8:][: to_bit - from_bit].reshape(stop - start, self.low_bits).astype(np.uint64)
        return high | (low << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

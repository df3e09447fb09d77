"""Wavelet matrix (Claude and Navarro, SPIRE 2012), which stores a sequence of ids as one bit plane per id bit.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after stably
partitioning the ids by the previous bit, zeros first. Access, count and locate queries traverse the planes with rank
and select, without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

from jobloom.llm.batches import counts_to_offsets


class BitPlane:
    """A packed bit vector with a rank directory holding the number of set bits before each 64-bit word."""

    def __init__(self, words: np.ndarray, length: int):
        self._words = words
        self._ones_before = counts_to_offsets(np.bitwise_count(words))
        self.zeros = length - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_idx = np.searchsorted(word_ranks, ranks, "right") - 1
        unpacked = np.unpackbits(
            self._words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        prefix_counts = np.cumsum(unpacked == bit, axis=1, dtype=np.uint8)
        return 64 * word_idx + np.count_nonzero(
            prefix_counts <= (ranks - word_ranks[word_idx])[:, None], axis=1
        )

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` with the given ``bits`` to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of ``length`` ids stored in bit ``planes`` of ``length // 64 + 1`` little-endian 64-bit words each."""

    def __init__(self, planes: bytes, length: int):
        self.planes, self.length = planes, length
        self._words = np.frombuffer(planes, "<u8").reshape(-1, length // 64 + 1)

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros((max_id.bit_length(), (len(ids) // 64 + 1) * 8), np.uint8)
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            is_set = ids & (1 << shift) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(is_set, bitorder="little")
            ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
        return cls(planes.tobytes(), len(ids))

    def unpack(self) -> np.ndarray:
        """Decode all ids in their original order."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self._words)) - 1))
        for shift, words in enumerate(self._words[::-1]):
            is_set = np.unpackbits(
                words.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            zero_positions = np.flatnonzero(~is_set)
            reordered = np.empty_like(ids)
            reordered[zero_positions] = ids[: len(zero_positions)]
            reordered[np.flatnonzero(is_set)] = ids[len(zero_positions) :] | (
                1 << shift
            )
            ids = reordered
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._bit_planes():
            bits = plane.bits(positions)
            ids = ids << 1 | bits
            positions = plane.follow(bits, positions)
        return ids

    def count(self, token: int) -> int:
        return len(self._last_range(token, self._bit_planes()))

    def places(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        planes = self._bit_planes()
        token_range = self._last_range(token, planes)
        positions = np.arange(token_range.start, token_range.stop)
        for shift, plane in enumerate(reversed(planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bit_planes(self) -> list[BitPlane]:
        return [BitPlane(words, self.length) for words in self._words]

    def _last_range(self, token: int, planes: list[BitPlane]) -> range:
        """Return the range that ``token`` occupies after the last plane, where equal ids are contiguous."""
        if token >> len(planes):
            return range(0)
        bounds = np.array([0, self.length])
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bounds = plane.follow(token >> shift & 1, bounds)
        return range(*bounds)

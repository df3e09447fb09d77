"""Vectorized helpers for a task's Arrow batches: size-bounded slicing, byte access, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 20x the memory of the input text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Rechunk batches in row order, yielding a table once its ``text`` plus row overhead reaches ``size`` bytes."""
    buffered, remaining_bytes = [], size
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], size
    if buffered:
        yield pa.Table.from_batches(buffered)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: a prefix sum that starts at 0 and ends with the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return the index of each element's first occurrence."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(changes(np.maximum.accumulate(codes)))[codes]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from byte offsets into ``data``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def text_bytes(
    texts: pa.ChunkedArray, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts`` (no nulls allowed). ``lower`` lowercases A-Z only."""
    combined = texts.combine_chunks().cast(pa.large_binary())
    _, offset_buffer, data_buffer = combined.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(combined) + 1, combined.offset * 8
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data = data | (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
    return data, offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` values starting at each index, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN
        combined += padded[offset : offset + len(hashes)]
    return mix_hash64(combined)


class Words:
    """Flat word index over a batch of texts. Text ``i`` contains the words in ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.ChunkedArray, lower: bool = False):
        self.data, self.text_offsets = text_bytes(texts, lower)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix_hash64(
                (uint64_view[offsets] & _LOW_BYTES[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _GOLDEN
            )

        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = concat_ranges(1, n_extra_blocks) * 8
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes

    def passages(self, start_word_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Extract passages of ``counts`` words starting at each index in ``start_word_idx``. Passages may overlap."""
        starts = self.starts[start_word_idx]
        lengths = self.ends[start_word_idx + counts - 1] - starts
        return to_binary_array(
            counts_to_offsets(lengths), self.data[concat_ranges(starts, lengths)]
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Within this batch, two words share a code if and only if they are equal."""
        words = to_binary_array(
            counts_to_offsets(self.ends - self.starts), self.data[~is_space(self.data)]
        )
        return words.dictionary_encode().indices.to_numpy()

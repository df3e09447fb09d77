"""Split texts into fragments that a byte-level tokenizer encodes independently, so duplicates are encoded only once.

``SPLIT_PATTERN`` never matches across or looks past two kinds of boundary: before the last whitespace character
preceding a word, and between an ASCII letter and ASCII punctuation. Both can be detected from two adjacent bytes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from jobloom.llm.batches import (
    to_binary_array,
    to_list_array,
    slice_batches,
    text_bytes,
)

# The pre-tokenization pattern that byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE = _build_byte_mask(string.whitespace.encode())
_MAYBE_SPACE = _build_byte_mask(_WHITESPACE_LEAD_BYTES)
_LETTER = _build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _build_byte_mask(string.punctuation.encode())


class Fragments:
    """Dictionary-encoded documents: the ``distinct`` fragments and each document's indices into them."""

    def __init__(self, docs: pa.Table):
        self._ids = []
        self._bounds = []
        fragment_arrays = []
        for batch in slice_batches(docs.to_batches()):
            data, offsets = text_bytes(batch["text"])
            split_offsets = _find_split_offsets(data, offsets)
            self._ids.append(batch["doc_id"].combine_chunks())
            self._bounds.append(np.searchsorted(split_offsets, offsets))
            fragment_arrays.append(to_binary_array(split_offsets, data))
        encoded = (
            pa.chunked_array(fragment_arrays, pa.binary()).dictionary_encode().chunks
        )
        self.distinct = encoded[0].dictionary if encoded else pa.array([], pa.binary())
        self._codes = pa.chunked_array([chunk.indices for chunk in encoded], pa.int32())

    def spell(
        self, fragment_values: pa.ListArray
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield the document ids and each document's concatenated fragment values, one batch at a time.

        ``fragment_values`` holds one list per distinct fragment.
        """
        offset = 0
        for ids, bounds in zip(self._ids, self._bounds):
            gathered = fragment_values.take(
                self._codes.slice(offset, bounds[-1]).combine_chunks()
            )
            offset += bounds[-1]
            yield ids, to_list_array(
                gathered.offsets.to_numpy()[bounds], gathered.values
            )


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the safe split offsets and text boundaries. Trailing whitespace precedes no word, so it is not split."""
    is_split = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(_SPACE.take(data[:-1]))
    is_split[space_offsets] = ~_MAYBE_SPACE.take(data[space_offsets + 1])
    is_split[np.maximum(offsets - 1, 0)] = False
    punctuation_offsets = np.flatnonzero(_PUNCTUATION.take(data[1:])) + 1
    is_split[punctuation_offsets] = _LETTER.take(data[punctuation_offsets - 1])
    is_split[offsets] = True
    return np.flatnonzero(is_split)

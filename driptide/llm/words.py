"""Tokenise batches of texts and compute 64-bit hashes of words and n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driptide.llm import arrays

_SPACE = 0x20
_WHITESPACE = bytes([_SPACE, *range(0x09, 0x0E)])
_BYTES = bytes(range(256))

# Translation tables that normalise word bytes and map all other bytes to a space.
VERBATIM = _BYTES.translate(bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE)))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in _BYTES.lower()
)

# Odd multipliers, one per variant of the n-gram hash.
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF97))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class Words:
    """A tokenised batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    ``raw`` holds the newline-terminated texts, and ``data`` the same bytes after normalisation.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = VERBATIM) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        raw, self.byte_offsets = arrays.flatten_strings(terminated)
        self.raw = np.frombuffer(raw, np.uint8)
        self.data = np.frombuffer(raw.translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts, self.ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all words, each followed by one space, and their offsets."""
        mask = self.data != _SPACE
        mask[self.ends] = True
        return self.data[mask], arrays.sizes_to_offsets(self.ends - self.starts + 1)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word n-gram that lies within one text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def window_hashes(
        self, starts: np.ndarray, width: int, variant: int = 0
    ) -> np.ndarray:
        """Hash the ``width``-word n-gram at each start index."""
        hashes = np.zeros(max(len(self) - width + 1, 0), np.uint64)
        for shift in range(width):
            hashes *= _MULTIPLIERS[variant]
            hashes += self.hashes[shift : shift + len(hashes)]
        return arrays.mix64(hashes[starts])

    def spans(self, word_mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of selected words as `SPANS_TYPE` (zero-based, end-exclusive)."""
        bounds = arrays.run_offsets(word_mask, self.owners)
        is_selected = word_mask[bounds[:-1]]
        starts = bounds[:-1][is_selected]
        ends = bounds[1:][is_selected]
        text_starts = self.offsets[self.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return arrays.to_list_array(np.searchsorted(starts, self.offsets), spans)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` slice in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = blocks[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return arrays.mix64(
            arrays.mix64(content) + remaining.astype(np.uint64) * _MULTIPLIERS[0]
        )

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * arrays.concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(starts[span_ids] + offsets, sizes[span_ids] - offsets)
    hashes[long_spans] += arrays.row_sums(
        tail_hashes, arrays.sizes_to_offsets(n_tail_blocks), np.uint64
    )
    return hashes

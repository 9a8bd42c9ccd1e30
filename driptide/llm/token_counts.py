"""Exact token counting with finite-state transducers, without materializing the tokens."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from driptide.llm import arrays
from driptide.llm.tasks import add_columns, cache_per_worker
from driptide.llm.transducers import (
    WORD_START,
    PAD,
    TokenCountTransducer,
    Kind,
    WordSplitter,
)
from driptide.llm.vocabulary import Vocabulary, read_tokenizer

_CHARACTER_CLASSES = {Kind.LETTER: r"\p{L}", Kind.NUMBER: r"\p{N}", Kind.WHITE: r"\s"}
# Suffixes that can follow the apostrophe in an English contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNCLASSIFIED = 255


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep_text: bool = True
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under the given byte-level BPE tokenizer.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``. A special token in
    the text counts as one token, and null text counts as zero. Requires no ids and no shuffle.
    """
    spark = docs.sparkSession
    get_counter = cache_per_worker(
        spark, TokenCounter, read_tokenizer(spark, tokenizer_path)
    )
    return add_columns(
        docs,
        ["text"],
        lambda texts: [get_counter().count(texts)],
        "n_tokens bigint",
        keep_text,
    )


class TokenCounter:
    """Counts tokens by splitting texts into chunks of ``chunk_bytes`` and running both transducers."""

    def __init__(
        self, tokenizer_json: str, chunk_bytes: int = 128, **limits: int
    ) -> None:
        vocabulary = Vocabulary(tokenizer_json)
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        is_supported = (
            required.items() <= (vocabulary.settings["pre_tokenizer"] or {}).items()
        )
        if (
            not is_supported
            or vocabulary.settings["normalizer"]
            or vocabulary.word_suffix
        ):
            raise ValueError(
                "the tokenizer must split by the byte-level pattern and nothing else"
            )
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = WordSplitter()
        self._counter = TokenCountTransducer(vocabulary, **limits)
        self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        self._chunk_bytes = chunk_bytes

    def count(self, texts: pa.Array) -> np.ndarray:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        parts = [self._specials.split(text.decode(errors="replace")) for text in raw]
        n_parts = np.array(list(map(len, parts)), np.int64)
        counts = self._count_plain(
            [part for text_parts in parts for part in text_parts]
        )
        return arrays.row_sums(counts, arrays.sizes_to_offsets(n_parts)) + n_parts - 1

    def _count_plain(self, texts: list[str]) -> np.ndarray:
        data, offsets = arrays.flatten_strings(pa.array(texts, pa.large_string()))
        data = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        kinds = np.full(len(data), Kind.TRAILING, np.uint8)
        kinds[data & 0xC0 != 0x80] = self._kinds(texts)

        # Pad each text to a whole number of chunks, with at least one byte of padding.
        chunk_offsets = arrays.sizes_to_offsets(sizes // self._chunk_bytes + 1)
        chunk_lengths = np.full(chunk_offsets[-1], self._chunk_bytes, np.int16)
        chunk_lengths[chunk_offsets[1:] - 1] = sizes % self._chunk_bytes
        is_text = np.arange(self._chunk_bytes, dtype=np.int16) < chunk_lengths[:, None]

        def to_chunks(values: np.ndarray, padding: int) -> np.ndarray:
            matrix = np.full(is_text.shape, padding, np.uint8)
            matrix[is_text] = values
            return np.ascontiguousarray(matrix.T)

        is_start = self._splitter.beginnings(to_chunks(kinds, Kind.END))
        totals = self._counter.running_counts(
            to_chunks(data, PAD) + is_start * np.int16(WORD_START)
        )
        return np.diff(totals[chunk_offsets[1:] - 1], prepend=0)

    def _kinds(self, texts: list[str]) -> np.ndarray:
        """Return the `Kind` of each character."""
        codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        ends = np.cumsum(list(map(len, texts)))
        kinds = self._classify(codepoints)

        is_whitespace = kinds == Kind.WHITE
        precedes_text = np.append(~is_whitespace[1:], False)[: len(is_whitespace)]
        precedes_text[ends[ends > 0] - 1] = False
        last_ws = np.flatnonzero(is_whitespace & precedes_text)
        kinds[last_ws] = np.where(
            codepoints[last_ws] == ord(" "), Kind.LAST_SPACE, Kind.LAST_WHITE
        )

        quotes = np.flatnonzero(codepoints == ord("'"))
        remaining_chars = ends[np.searchsorted(ends, quotes, "right")] - quotes - 1
        for suffix in _CONTRACTIONS:
            matches = quotes[remaining_chars >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[codepoints[matches + offset] == ord(letter)]
            kinds[matches] = Kind.QUOTE_1 if len(suffix) == 1 else Kind.QUOTE_2
        return kinds

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify code points with ``tokenizers``, since categories vary by Unicode version."""
        kinds = self._classes.take(codepoints)
        uncached = np.unique(codepoints[kinds == _UNCLASSIFIED])
        if not len(uncached):
            return kinds
        self._classes[uncached] = Kind.OTHER
        characters = "".join(map(chr, uncached))
        for kind, pattern in _CHARACTER_CLASSES.items():
            matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
                characters
            )
            self._classes[[ord(character) for character, _ in matches]] = kind
        return self._classes.take(codepoints)

"""Exact linear-time byte-pair encoding using backtracking, and decoding using an offset table.

One Aho-Corasick pass finds the longest token at each position in a word. The encoder picks the
longest token compatible with the previous one, and backtracks if there is none. Every prefix has a
unique encoding, so a failed position never needs a retry and no position is entered twice.

Both encoding and decoding run row by row within the scan tasks and require no shuffle.
"""

import json
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from driptide.llm import arrays
from driptide.llm.tasks import Columns, add_columns, cache_per_worker
from driptide.llm.vocabulary import (
    NO_TOKEN,
    WORD_END,
    Vocabulary,
    bytes_to_unicode,
    read_tokenizer,
)

# Per-worker cache limits: maximum number of entries and maximum key length.
_KNOWN_WORDS, _KNOWN_LENGTH = 300_000, 48
# Matches text that needs no Unicode composition: all code points below the combining marks.
_PLAIN_LATIN = re.compile(r"[\x00-\u02FF]*")
_LOWER_CASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def encode(docs: DataFrame, tokenizer_path: str, keep_text: bool = True) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each ``text``, using the given tokenizer file.

    The output matches the ``tokenizers`` library with ``add_special_tokens=False``; special tokens
    in the text map to their ids. Null text has no tokens. ``doc_id`` is unused and duplicates stay.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, Encoder, read_tokenizer(spark, tokenizer_path)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids = get_encoder().encode(texts)
        return ids, ids.value_lengths()

    return add_columns(
        docs, ["text"], encode_batch, "token_ids array<int>, n_tokens bigint", keep_text
    )


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the ``decoded`` text of each row's ``token_ids``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped.
    """
    get_decoder = broadcast_decoder(encoded_docs.sparkSession, tokenizer_path)
    return add_columns(
        encoded_docs,
        ["token_ids"],
        lambda ids: [get_decoder().decode(ids)],
        "decoded string",
    )


def broadcast_decoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "Decoder"]:
    """Return a getter for the per-worker `Decoder`, for tasks that use decoded text directly."""
    return cache_per_worker(spark, Decoder, read_tokenizer(spark, tokenizer_path))


class BacktrackingEncoder:
    """Encodes single words, given in the same string representation as the vocabulary's tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._compatible = vocabulary.compatible
        self._lengths = list(map(len, vocabulary.spellings))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_str in enumerate(vocabulary.spellings):
            self._automaton.add_word(token_str, token)
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_prefix(token_str[:-1]) for token_str in vocabulary.spellings
        ]

    def tokens(self, word: str) -> list[int]:
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        word_length = len(word)
        longest_matches = [NO_TOKEN] * (word_length + 1)
        for last_pos, token in self._automaton.iter(word):
            longest_matches[last_pos + 1 - lengths[token]] = token

        stack = [NO_TOKEN]
        failed = bytearray(word_length + 1)
        pos, token = 0, longest_matches[0]
        while pos < word_length:
            if token == NO_TOKEN:
                failed[pos] = True
                pos -= lengths[stack[-1]]
                token = prefix_tokens[stack.pop()]
            elif not failed[end := pos + lengths[token]] and is_compatible(
                stack[-1], token
            ):
                stack.append(token)
                pos, token = end, longest_matches[end]
            else:
                token = prefix_tokens[token]
        return stack[1:]

    def _longest_prefix(self, text: str) -> int:
        while text and text not in self._automaton:
            text = text[:-1]
        return self._automaton.get(text) if text else NO_TOKEN


class Encoder:
    """Encodes text, applying the tokenizer's own normalization and pre-tokenization rules."""

    def __init__(self, tokenizer_json: str) -> None:
        self._vocabulary = vocabulary = Vocabulary(tokenizer_json)
        self._backtracker = BacktrackingEncoder(vocabulary)
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(
            json.dumps({**vocabulary.settings, "model": empty_model})
        )
        self._word_pattern = _lower_case_word_pattern(vocabulary.settings)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})".encode()
        )
        self._of_word = _BoundedCache(self._encode_word).__getitem__
        self._of_stretch = _BoundedCache(self._encode_stretch).__getitem__

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed_ids = [
            self._encode_text(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        offsets = arrays.sizes_to_offsets(
            np.array(list(map(len, packed_ids)), np.int64) // 4
        )
        return arrays.to_list_array(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def _encode_text(self, text: bytes) -> bytes:
        """Encode one text. Here and below, ids are packed int32 bytes for cheap concatenation."""
        ids = []
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                ids.append(array("i", [self._vocabulary.special_ids[part.decode()]]))
            else:
                ids += map(
                    self._of_stretch, part.split() if self._word_pattern else [part]
                )
        return b"".join(ids)

    def _encode_stretch(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._word_pattern and _PLAIN_LATIN.fullmatch(text):
            words = self._word_pattern.findall(text.lower())
        else:
            if self._rules.normalizer is not None:
                text = self._rules.normalizer.normalize_str(text)
            words = [
                text[start:end]
                for _, (start, end) in self._rules.pre_tokenizer.pre_tokenize_str(text)
            ]
        return b"".join(map(self._of_word, words))

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        if self._vocabulary.word_suffix:
            symbols = symbols[:-1] + chr(WORD_END + ord(symbols[-1]))
        ids = self._vocabulary.ids
        return array(
            "i", [ids[token] for token in self._backtracker.tokens(symbols)]
        ).tobytes()


class Decoder:
    """Decodes token ids by gathering slices from a single buffer, using an offset per id.

    A byte-level decoder reconstructs the text. With no decoder, tokens are joined with spaces.
    """

    def __init__(self, tokenizer_json: str) -> None:
        settings = json.loads(tokenizer_json)
        self._gives_bytes = settings["decoder"] is not None
        if self._gives_bytes and settings["decoder"]["type"] != "ByteLevel":
            raise ValueError("only byte-level decoders are supported")
        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }

        def token_to_bytes(token: str) -> bytes:
            return (
                token.translate(unicode_to_byte).encode("latin1")
                if self._gives_bytes
                else token.encode()
            )

        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in settings["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._table = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = arrays.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._table.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._table)))
        )
        if tokens.null_count:
            offsets = arrays.sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets]
        separator = b"" if self._gives_bytes else b" "
        joined = pc.binary_join(
            arrays.to_list_array(offsets, tokens.drop_null()), separator
        )
        if self._gives_bytes:
            joined = pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return joined.cast(pa.string())


class _BoundedCache(dict):
    """Memoizes a function. The cache is cleared when full, which avoids eviction bookkeeping."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: str | bytes) -> bytes:
        value = self._function(key)
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        if len(key) <= _KNOWN_LENGTH:
            self[key] = value
        return value


def _lower_case_word_pattern(settings: dict) -> "regex.Pattern | None":
    """Return the word regex if the tokenizer lowercases and keeps only whitespace-free matches.

    For such a tokenizer, whitespace-delimited chunks can be encoded independently.
    """
    pre_tokenizer = settings["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "the pre-tokenizer must end with a byte-level step that adds no space"
        )
    if len(split_steps) != 1 or last_step["use_regex"]:
        return None
    pattern = split_steps[0].get("pattern", {}).get("Regex")
    keeps_matches = (split_steps[0].get("behavior"), split_steps[0].get("invert")) == (
        "Removed",
        True,
    )
    is_lowercasing = (settings["normalizer"] or {}).get(
        "normalizers"
    ) == _LOWER_CASE_NORMALIZERS
    if pattern and keeps_matches and is_lowercasing:
        drops_spaces = " " not in "".join(regex.findall(pattern, " a a 1 1 . . 's "))
        return regex.compile(pattern) if drops_spaces else None
    return None

"""Byte-pair encoding (BPE) vocabularies in the JSON format of the ``tokenizers`` library.

BPE is defined by applying merges from a priority queue, but its output can be checked locally: it
is the only segmentation of a word in which every pair of adjacent tokens is *compatible*, meaning
that encoding their concatenated text yields exactly those two tokens. The encoder and the token
counter both rely on this property, so neither has to apply merges.
"""

import json
import os
from pathlib import Path

from pyspark.sql import SparkSession

# Sentinel for the previous token at the start of a word. Compatible with any token.
NO_TOKEN = -1
# Offset added to a word's last byte in vocabularies with an end-of-word suffix.
WORD_END = 256

_PAIR_CACHE_SIZE = 600_000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as text. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    local_path = Path(path) if "/" in path else Path(os.environ["TOKENIZER_DIR"], path)
    return local_path.read_text(encoding="utf-8")


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class Vocabulary:
    """The tokens reachable through BPE merges, indexed in merge order.

    ``spellings[token]`` has one character per byte; ``ids[token]`` is the id in the tokenizer file.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.settings = json.loads(tokenizer_json)
        model = self.settings.pop("model")
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        added = self.settings["added_tokens"]
        if any(
            t[key]
            for t in added
            for key in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must match their text exactly")
        self.special_ids = {token["content"]: token["id"] for token in added}
        self.word_suffix = model["end_of_word_suffix"] or ""

        alphabet = bytes_to_unicode()
        alphabet += [
            symbol + self.word_suffix for symbol in alphabet if self.word_suffix
        ]
        self._n_symbols = len(alphabet)
        self.spellings = list(map(chr, range(len(alphabet))))
        self._parts = [(token, token) for token in range(len(alphabet))]
        self._merged: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        ranks = {symbol: token for token, symbol in enumerate(alphabet)}
        for merge in model["merges"]:
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            if first not in ranks or second not in ranks or first + second in ranks:
                raise ValueError("each merge must make a new token out of earlier ones")
            ranks[first + second] = self._add_merge(ranks[first], ranks[second])
        self.ids = [
            model["vocab"][piece] for piece, token in ranks.items() if token != NO_TOKEN
        ]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left`` in a word. Results are cached per pair."""
        pair = left << 32 | right
        result = self._compatible.get(pair)
        if result is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            result = self._compatible[pair] = left == NO_TOKEN or self._stay_apart(
                left, right
            )
        return result

    def _add_merge(self, left: int, right: int) -> int:
        """Add and return the merged token, or ``NO_TOKEN`` if earlier merges make it unreachable."""
        if NO_TOKEN in (left, right) or not self._stay_apart(left, right):
            return NO_TOKEN
        self._merged[left << 32 | right] = token = len(self.spellings)
        self.spellings.append(self.spellings[left] + self.spellings[right])
        self._parts.append((left, right))
        return token

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the boundary outranks the merges that built the two tokens.

        Merges next to the boundary are undone in reverse order. Ties go to the leftmost merge, so
        a merge across the boundary takes priority over an equal one to its right.
        """
        merged = self._merged
        parts = self._parts
        rank_limit = len(self._parts)
        while merged.get(left << 32 | right, rank_limit) >= rank_limit:
            if left > right:
                if left < self._n_symbols:
                    return True
                rank_limit, left = left, parts[left][1]
            elif right < self._n_symbols:
                return True
            else:
                rank_limit, right = right + 1, parts[right][0]
        return False

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from driptide.sources.tables import from_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  we'll 'LL  'd'd''s !'s \n're\t'v 've'",
    "x\x00y \x00 \x1c\x1d\x1e\x1f \x85 \xa0 \xa0z",
    " \N{EM SPACE}\N{ZERO WIDTH SPACE}q\N{LINE SEPARATOR}",
    "\N{ZERO WIDTH NO-BREAK SPACE}ΟΔΟΣ Σ İstanbul Straße ǅ e\N{COMBINING ACUTE ACCENT} Å ½ ٣ Ⅷ",
    "日本語のテキスト 😀👩‍👩‍👧 한국어 1234567890 3.14",
    "<|endoftext|>a <|startoftext|> b<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| ",
    "a" * 3001 + " " + "=" * 2000 + " " * 700 + "\n" * 300 + "abc" * 500,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(
    text: str, seed: int, n_edits: int, vocabulary: int = 100_000
) -> str:
    """Return the text after ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        new_word = f"e{rng.randrange(vocabulary)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [words[position], new_word]]
        )
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows, n_partitions: int = 2) -> DataFrame:
    return from_rows(spark, list(rows), "doc_id bigint, text string").repartition(
        n_partitions
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_canonically(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, in a deterministic value-based order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

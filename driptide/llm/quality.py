"""Document quality filtering with two fixed rules and a decision list learned from labelled data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from driptide.llm import arrays, decision_lists
from driptide.llm.decision_lists import DecisionList
from driptide.llm.documents import filter_by_text
from driptide.llm.tasks import Columns, add_columns
from driptide.llm.words import Words, span_hashes
from driptide.workspace import stage_to_parquet

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

# ASCII characters to count, keyed by output column.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
]
# Ratio features used by the rules, as (numerator, denominator). A zero denominator gives 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
}
FEATURES = ["n_words", *RATIOS]


def text_statistics(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add counts and `RATIOS` computed over each full ``text``. All are 0 for a null text.

    Words are split on ASCII whitespace; ``word_chars`` counts their code points, and short words
    have at most three bytes. ``n_repeat_words`` counts words in trigrams that repeat within the
    text. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that equal an earlier one.
    """
    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    with_counts = add_columns(docs.drop(*RATIOS), ["text"], _count, schema, keep_text)
    return with_counts.withColumns(
        {
            name: expr(f"{numerator} / greatest({denominator}, 1)")
            for name, (numerator, denominator) in RATIOS.items()
        }
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DecisionList:
    """Learn rejection rules from ``labels`` (``doc_id``, ``quality``), where quality 0 means poor.

    Samples the ``max_examples`` labelled ids with the lowest hashes, computes statistics for their
    texts only, and trains on those that pass the fixed rules. An id with several texts gives one
    example. Multiple labels are resolved by majority vote, and ties count as good. Null labels and
    ids are ignored. Returns no rules unless the examples include both classes.
    """
    sampled_labels = broadcast(_sample_labels(labels, max_examples))
    statistics = text_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), False
    )
    examples = (
        apply_quality_rules(statistics, DecisionList())
        .filter("kept")
        .groupBy("lot", "doc_id", "is_poor")
        .agg(F.max(struct(*FEATURES)).alias("features"))
        .select("lot", "doc_id", "is_poor", "features.*")
        .toArrow()
        .sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    )
    features = {name: examples[name].to_numpy().astype(float) for name in FEATURES}
    return decision_lists.learn(features, examples["is_poor"].to_numpy().astype(bool))


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, the first learned ``rule`` that rejects a document, and ``kept``.

    The fixed rules reject texts that are too short (including null and empty) or too repetitive.
    """
    is_short = f"n_words < {MIN_WORDS}"
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return statistics.withColumns(
        {
            "base_failed": expr(f"{is_short} OR {is_repetitive}"),
            "rule": rules.first_match(),
        }
    ).withColumn("kept", expr("NOT base_failed AND rule IS NULL"))


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that `apply_quality_rules` keeps, in one pass with no shuffle."""
    return filter_by_text(
        docs, lambda df: apply_quality_rules(text_statistics(df), rules).filter("kept")
    )


def _sample_labels(labels: DataFrame, n_ids: int) -> DataFrame:
    """Return the ``n_ids`` labelled ids with the lowest hash (``lot``) and their ``is_poor`` flag."""
    majority_labels = stage_to_parquet(
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("2 * count_if(quality = 0) > count(*) AS is_poor"))
    ).withColumn("lot", xxhash64("doc_id"))
    # Pre-filter by hash so that each task doesn't send a full sample to the global limit.
    sample_fraction = 2 * n_ids / max(majority_labels.count(), 1)
    return (
        majority_labels.filter(col("lot") / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy("lot")
        .limit(n_ids)
    )


def _count(texts: pa.Array) -> Columns:
    words = Words(texts)
    word_sizes = words.ends - words.starts
    raw = words.raw.tobytes()

    def count_bytes(byte_values: bytes | range) -> np.ndarray:
        mask = np.frombuffer(
            raw.translate(bytes(b in byte_values for b in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))

    n_continuation_bytes = count_bytes(range(0x80, 0xC0))
    return (
        words.counts,
        arrays.row_sums(word_sizes, words.offsets) - n_continuation_bytes,
        arrays.row_sums(word_sizes <= 3, words.offsets),
        _count_repeated_words(words),
        *_count_lines(words),
        *map(count_bytes, _CHARACTER_CLASSES.values()),
    )


def _count_repeated_words(words: Words, width: int = 3) -> np.ndarray:
    starts = words.window_starts(width)
    doc_scoped_hashes = words.window_hashes(starts, width) + words.owners[starts].view(
        np.uint64
    )
    starts = starts[arrays.is_duplicated(doc_scoped_hashes)]
    return arrays.row_sums(
        arrays.span_mask(starts, starts + width, len(words)), words.offsets
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(words.raw == ord("\n"))
    starts = np.insert(ends[:-1] + 1, 0, 0)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.byte_offsets)
    doc_indices = arrays.owners(offsets)
    doc_scoped_hashes = span_hashes(words.raw, starts, ends) + doc_indices.view(
        np.uint64
    )
    _, first_indices = np.unique(doc_scoped_hashes, return_index=True)
    n_lines = np.diff(offsets)
    return n_lines, n_lines - np.bincount(
        doc_indices[first_indices], minlength=len(n_lines)
    )

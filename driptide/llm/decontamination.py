"""Detect benchmark items in documents using a prefix-filtered containment join.

Each item window is represented as a set of word shingles and their offsets. A document span that is
missing at most ``m`` of them must contain at least one of any ``m + 1``. Shingles are therefore
sorted by ascending corpus frequency, and only that prefix is joined to the documents. Each match
determines the alignment of a candidate window. Candidates that extend past the document bounds are
dropped, and the rest are verified word by word.

The benchmark is broadcast in blocks of bounded size. Each block requires two corpus scans: one to
count its shingles and one to join them. Only the hits are stored between blocks. The corpus is
shuffled at most once, and only if those hits are too large to broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from driptide.llm import arrays
from driptide.llm.documents import join_results, filter_by_text
from driptide.llm.tasks import (
    Columns,
    add_columns,
    map_column_batches,
    cache_per_worker,
)
from driptide.llm.words import ALPHANUMERIC, SPANS_TYPE, Words
from driptide.operators.joins import union_by_name
from driptide.workspace import stage_to_parquet

_BLOCK_BYTES = 4 << 20
# Batch size, in words, for verifying candidate windows.
_WORDS_PER_BATCH = 1 << 20
# Number of hash buckets for items. Only the bucket totals are summed in a single partition.
_ITEM_GROUPS = 256
_HIT_COLUMNS = {"hit_spans": SPANS_TYPE, "item_ids": "array<string>"}


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item.

    A window is any ``window`` consecutive words of an item, or the entire item if it is shorter.
    It matches a document span of the same length that has at least the fraction ``containment`` of
    its ``shingle``-word shingles at the same offsets. A containment of 1 requires an identical
    word sequence.
    """

    window: int = 10
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not 1 <= self.shingle <= self.window or not 0 < self.containment <= 1:
            raise ValueError("need 1 <= shingle <= window and 0 < containment <= 1")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with their matches in ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are lowercased. Adds
    ``n_words``, ``n_hit`` (the number of matched words), ``hit_spans`` (their zero-based word
    ranges), ``item_ids`` (distinct, sorted as strings) and ``contaminated``.

    A null text has no words, and an item with no words never matches. Rows with the same item id
    count as one item. An item with a null id still matches but is omitted from ``item_ids``.
    Document ids aren't used.
    """
    blocks = _iter_item_blocks(benchmark, block_bytes)
    scan_block = _make_scanner(docs, next(blocks), matching)
    staged_hits = []
    for items in blocks:
        hits = scan_block(_with_empty_hits(docs.select(_text_key(), "text"))).where(
            "n_hit > 0"
        )
        staged_hits.append(
            stage_to_parquet(hits.select("key", *_HIT_COLUMNS).distinct())
        )
        scan_block = _make_scanner(docs, items, matching)
    marked = scan_block(
        _join_hits(docs, union_by_name(*staged_hits))
        if staged_hits
        else _with_empty_hits(docs)
    )
    return marked.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `mark_contamination` flags. Rows with null text are kept."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return mark_contamination(df, benchmark, matching, block_bytes).where(
            "NOT contaminated"
        )

    return filter_by_text(docs, filter_uncontaminated)


def _make_scanner(
    docs: DataFrame, items: pa.Table, matching: MatchConfig
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that merges the hits for one item block into each row's existing hits."""
    frequencies = _corpus_frequencies(docs, items, matching)
    build_index = partial(_PrefixIndex, matching=matching)
    return partial(
        add_columns,
        inputs=["text", *_HIT_COLUMNS],
        compute=partial(
            _add_hits,
            cache_per_worker(docs.sparkSession, build_index, items, frequencies),
        ),
        schema=f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>",
    )


def _text_key() -> Column:
    return unhex(sha2("text", 256)).alias("key")


def _with_empty_hits(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: array().cast(dtype) for name, dtype in _HIT_COLUMNS.items()}
    )


def _join_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Join each document to its merged ``hits``, which have at most one row per key and block."""
    merged = hits.groupBy("key").agg(
        *(flatten(collect_list(c)).alias(c) for c in _HIT_COLUMNS)
    )
    return join_results(docs, _text_key(), stage_to_parquet(merged)).withColumns(
        {
            name: coalesce(name, array().cast(dtype))
            for name, dtype in _HIT_COLUMNS.items()
        }
    )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items as one or more tables, each exceeding ``block_bytes`` by at most one item."""
    items = (
        benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
        .where("text IS NOT NULL")
        .distinct()
        .withColumn("size", expr("octet_length(concat_ws(' ', item_id, text)) + 8"))
        .withColumn("group", pmod(xxhash64("item_id", "text"), _ITEM_GROUPS))
    )
    group_sizes = items.groupBy("group").agg(F.sum("size").alias("size"))
    group_offset_sql = "sum(size) OVER (ORDER BY group) - size AS before"
    running_size = F.sum("size").over(
        Window.partitionBy("group").orderBy("item_id", "text")
    )
    items = stage_to_parquet(
        items.join(group_sizes.selectExpr("group", group_offset_sql), "group").select(
            "item_id",
            "text",
            floor((col("before") + running_size - col("size")) / block_bytes).alias(
                "block"
            ),
        )
    )
    for (block,) in items.select("block").distinct().collect() or [(0,)]:
        yield items.where(col("block") == block).drop("block").toArrow()


def _corpus_frequencies(
    docs: DataFrame, items: pa.Table, matching: MatchConfig
) -> pa.Table:
    """Count the occurrences of each item ``shingle`` across all documents."""
    get_shingles = cache_per_worker(
        docs.sparkSession, partial(_ItemShingles, matching=matching), items
    )

    def count_shingles(texts: pa.Array) -> Iterator[Columns]:
        _, shingle_ids = get_shingles().find(Words(texts, ALPHANUMERIC))
        yield np.unique(shingle_ids, return_counts=True)

    counts = map_column_batches(
        docs.select("text"), count_shingles, "shingle bigint, n bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()


class _ItemShingles:
    """Index of the distinct shingles in an item block. ``at`` maps start positions to shingle ids."""

    def __init__(self, items: pa.Table, matching: MatchConfig) -> None:
        self.words = words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        self.widths = np.minimum(words.counts, matching.shingle)
        self._distinct_widths = np.unique(self.widths[self.widths > 0])
        hashes = np.zeros(len(words), np.uint64)
        for width in self._distinct_widths:
            starts = words.window_starts(width)
            starts = starts[self.widths[words.owners[starts]] == width]
            hashes[starts] = words.window_hashes(starts, width)
        unique_hashes, self.at = np.unique(hashes, return_inverse=True)
        self.numbers = pd.Index(unique_hashes)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and shingle id of each occurrence in ``words``."""
        matches = [np.empty((2, 0), np.int64)]
        for width in self._distinct_widths:
            starts = words.window_starts(width)
            shingle_ids = self.numbers.get_indexer(words.window_hashes(starts, width))
            matches.append(
                np.stack([starts[shingle_ids >= 0], shingle_ids[shingle_ids >= 0]])
            )
        return tuple(np.hstack(matches))


class _PrefixIndex:
    """Inverted index of the windows in an item block, keyed by their rarest shingles."""

    def __init__(
        self, items: pa.Table, frequencies: pa.Table, matching: MatchConfig
    ) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self._shingles = shingles = _ItemShingles(items, matching)
        words = shingles.words
        self._strings = arrays.to_string_array(*words.spaced)

        lengths = np.minimum(words.counts, matching.window)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self._starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        self._items = words.owners[self._starts]
        self._lengths = lengths[self._items]
        self._sizes = self._lengths - shingles.widths[self._items] + 1
        self._needed = (
            np.ceil(self._sizes * matching.containment - 1e-9).astype(int).clip(1)
        )

        shingle_counts = np.zeros(len(shingles.numbers), np.int64)
        shingle_counts[frequencies["shingle"].to_numpy()] = frequencies["n"].to_numpy()
        prefixes = [np.empty((2, 0), np.int64)]
        prefixes += [
            self._prefixes(s, shingle_counts)
            for s in arrays.batch_slices(self._sizes, 1 << 18)
        ]
        windows, offsets = np.hstack(prefixes)
        shingle_ids = shingles.at[self._starts[windows] + offsets]
        order = np.argsort(shingle_ids)
        self._windows = windows[order]
        self._places = offsets[order]
        self._postings = np.searchsorted(
            shingle_ids[order], np.arange(len(shingle_counts) + 1)
        )
        self._matches_at_once = _WORDS_PER_BATCH // int(lengths.max(initial=1))

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start, end and item index of every window match, in batches."""
        shingle_starts, shingle_ids = self._shingles.find(words)
        n_matches = self._postings[shingle_ids + 1] - self._postings[shingle_ids]
        for batch in arrays.batch_slices(n_matches, self._matches_at_once):
            entries = arrays.concat_ranges(
                self._postings[shingle_ids[batch]], n_matches[batch]
            )
            positions = np.repeat(shingle_starts[batch], n_matches[batch])
            windows = self._windows[entries]
            starts = positions - self._places[entries]
            doc_indices = words.owners[positions]
            ends = starts + self._lengths[windows]
            in_bounds = np.flatnonzero(
                (starts >= words.offsets[doc_indices])
                & (ends <= words.offsets[doc_indices + 1])
            )
            if len(in_bounds):
                verified = in_bounds[
                    self._contains(words, starts[in_bounds], windows[in_bounds])
                ]
                yield starts[verified], ends[verified], self._items[windows[verified]]

    def _prefixes(self, batch: slice, shingle_counts: np.ndarray) -> np.ndarray:
        """Return the window index and offset of each window's ``m + 1`` rarest shingles.

        ``m`` is the number of shingles a match is allowed to miss.
        """
        sizes = self._sizes[batch]
        windows = np.repeat(np.arange(batch.start, batch.stop), sizes)
        offsets = arrays.concat_ranges(0, sizes)
        counts = shingle_counts[self._shingles.at[self._starts[windows] + offsets]]
        frequency_order = np.lexsort((counts, windows))
        prefix = frequency_order[
            offsets <= self._sizes[windows] - self._needed[windows]
        ]
        return np.stack([windows[prefix], offsets[prefix]])

    def _contains(
        self, words: Words, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Check which candidates meet the containment threshold, comparing words as strings."""
        lengths = self._lengths[windows]
        sizes = self._sizes[windows]
        doc_words = arrays.to_string_array(*words.spaced).take(
            arrays.concat_ranges(starts, lengths)
        )
        item_words = self._strings.take(
            arrays.concat_ranges(self._starts[windows], lengths)
        )
        cum_mismatches = arrays.sizes_to_offsets(
            np.asarray(pc.not_equal(doc_words, item_words))
        )
        shingle_starts = arrays.concat_ranges(
            arrays.sizes_to_offsets(lengths)[:-1], sizes
        )
        is_match = (
            cum_mismatches[shingle_starts]
            == cum_mismatches[shingle_starts + np.repeat(lengths - sizes + 1, sizes)]
        )
        return (
            arrays.row_sums(is_match, arrays.sizes_to_offsets(sizes))
            >= self._needed[windows]
        )


def _add_hits(
    get_index: Callable[[], _PrefixIndex],
    texts: pa.Array,
    spans: pa.ListArray,
    item_ids: pa.ListArray,
) -> Columns:
    """Merge the hits for one item block with the hits from previous blocks."""
    index = get_index()
    words = Words(texts, ALPHANUMERIC)
    doc_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        doc_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    hit_mask = arrays.span_mask(starts, ends, len(words))
    matched_ids = list(map(set, item_ids.to_pylist()))
    for starts, ends, item_indices in index.occurrences(words):
        hit_mask |= arrays.span_mask(starts, ends, len(words))
        for pair in np.unique(
            item_indices * len(texts) + words.owners[starts]
        ).tolist():
            item_index, doc_index = divmod(pair, len(texts))
            matched_ids[doc_index].add(index.item_ids[item_index])
    item_ids = [sorted(ids - {None}) for ids in matched_ids]
    return (
        words.counts,
        arrays.row_sums(hit_mask, words.offsets),
        words.spans(hit_mask),
        item_ids,
    )

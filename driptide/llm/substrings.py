"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each n-gram of ``width`` words is an edge from its (n-1)-gram prefix to its (n-1)-gram suffix, so a
document is a walk through the graph.

1. Edges are shuffled by fingerprint. An edge that also occurs in an earlier document is a repeated
   edge, identified by its source coordinates: that document and the position within it.
2. Repeated edges that are consecutive in both a document and its source form a shared walk.
3. The graph branches wherever a walk enters or leaves a source. The nonbranching paths between
   those nodes are unitigs, and a join maps each walk to the unitigs it covers.
4. Each unitig is hashed once at its source coordinates, however many copies it has. A copy is
   removed only if its cryptographic digest matches, so fingerprint collisions never remove text.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lead,
    struct,
)

from driptide.llm import arrays
from driptide.llm.documents import join_results, unique_column_name
from driptide.llm.packed import PACK_SCHEMA, Buckets, scatter_to_buckets
from driptide.llm.tasks import Columns, add_columns, map_column_batches
from driptide.llm.words import SPANS_TYPE, Words
from driptide.operators.joins import lookup_join
from driptide.workspace import settle

# The document key is the id plus a short text hash, which distinguishes rows that share an id.
_DOC_KEY_EXPR = "struct(bigint(doc_id) AS id, pmod(xxhash64(text), 65536) AS version)"
_DOC_KEY_TYPE = "struct<id: bigint, version: bigint>"
# A packed position holds the word index in its low bits and the version in its high bits.
_NUMBER_BITS = 32
# Unitigs are also split into tiles of this many source edges, which bounds the join's row size.
_TILE = 256
_WALK_SCHEMA = f"doc {_DOC_KEY_TYPE}, start bigint, source {_DOC_KEY_TYPE}, source_start bigint, n_edges bigint"


def remove_repeated_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every n-gram of ``width`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matching always uses
    the original input. Matched words and their trailing whitespace are removed from ``text``. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word offsets).

    Duplicates within a document, or among rows with the same id, are kept. Rows with a null id are
    excluded from matching and left unchanged, as are null, empty and short texts.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.dropna(subset=["doc_id", "text"]).selectExpr(
        f"{_DOC_KEY_EXPR} AS doc", "text"
    )
    walks = settle(_find_shared_walks(texts, width))
    copies = _map_walks_to_unitigs(
        walks, settle(_hash_source_unitigs(_build_unitigs(walks), texts, width))
    )

    copies_col = unique_column_name(docs, "copies")
    return add_columns(
        join_results(docs, expr(_DOC_KEY_EXPR), settle(copies.toDF("key", copies_col))),
        ["text", copies_col],
        partial(_remove_verified_spans, width=width),
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}",
        keep_inputs=False,
    )


def _find_shared_walks(texts: DataFrame, width: int) -> DataFrame:
    """Find the maximal runs of repeated edges that are consecutive within one source tile."""
    buckets = Buckets.for_texts(texts)
    edges = scatter_to_buckets(
        texts, partial(_scatter_edges, width=width, buckets=buckets)
    )
    repeated = buckets.gather(
        edges, partial(_route_repeated_edges, buckets=buckets), PACK_SCHEMA
    )
    return buckets.gather(repeated, _chain_edges, _WALK_SCHEMA)


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Split each source at its branch points and return the edge ranges covered by a walk."""
    window = Window.partitionBy("source").orderBy("start")
    return (
        walks.selectExpr(
            "source",
            "stack(2, source_start, 1, source_start + n_edges, -1) AS (start, joining)",
        )
        .groupBy("source", "start")
        .agg(F.sum("joining").alias("joining"))
        .withColumns(
            {
                "end": lead("start").over(window),
                "n_walks": F.sum("joining").over(window),
            }
        )
        .filter("n_walks > 0")
        .select("source", "start", "end")
    )


def _hash_source_unitigs(unitigs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Compute the digest of each unitig's words and group the results by source and tile."""
    unitigs_by_doc = unitigs.groupBy(col("source").alias("doc")).agg(
        collect_list(struct("start", "end")).alias("unitigs")
    )

    def hash_batch(
        keys: pa.Array, sources: pa.Array, paths: pa.ListArray
    ) -> Iterator[Columns]:
        words = Words(sources)
        rows, valid_paths, starts, ends = _locate_paths(words, paths, width)
        yield keys.take(rows), *valid_paths.flatten(), _span_digests(
            words, starts, ends
        )

    sources = lookup_join(texts, settle(unitigs_by_doc), "doc")
    schema = f"source {_DOC_KEY_TYPE}, start bigint, end bigint, digest string"
    return (
        map_column_batches(sources, hash_batch, schema)
        .groupBy("source", expr(f"start DIV {_TILE} AS tile"))
        .agg(collect_set(struct("start", "end", "digest")).alias("unitigs"))
    )


def _map_walks_to_unitigs(walks: DataFrame, tiles: DataFrame) -> DataFrame:
    """Collect the unitigs each document repeats, with offsets relative to that document."""
    unitigs_expr = """transform(
        filter(unitigs, u -> u.start >= source_start AND u.end <= source_start + n_edges),
        u -> struct(
            u.start - source_start + start AS start,
            u.end - source_start + start AS end,
            u.digest AS digest))"""
    tiled = walks.withColumn("tile", expr(f"source_start DIV {_TILE}"))
    joined = lookup_join(tiled, tiles, ["source", "tile"])
    return joined.groupBy("doc").agg(flatten(collect_list(expr(unitigs_expr))))


def _scatter_edges(
    keys: pa.Array, texts: pa.Array, width: int, buckets: Buckets
) -> Iterator[Columns]:
    """Hash-partition edges into buckets, salting duplicates to avoid skew from common passages.

    Only an edge's earliest document in the batch sends it to its hash bucket. Occurrences in later
    documents go, with a copy of the first occurrence, to a bucket chosen by a per-batch salt.
    """
    ids, versions = (field.to_numpy() for field in keys.flatten())
    distinct = arrays.run_offsets(ids, texts.dictionary_encode().indices.to_numpy())[
        :-1
    ]
    words = Words(texts.take(distinct))
    starts = words.window_starts(width)
    rows = words.owners[starts]
    shifts = (versions[distinct] << _NUMBER_BITS) - words.offsets[:-1]
    docs = ids[distinct][rows]
    places = starts + shifts[rows]
    # The bucket acts as a second fingerprint, so these 56 bits only distinguish edges within it.
    edges = words.window_hashes(starts, width) >> np.uint64(8)
    bucket_keys = words.window_hashes(starts, width, variant=1)
    del words, starts, rows

    first_idx = _first_occurrence_indices(edges, docs, places)
    is_dup = docs[first_idx] < docs
    yield buckets.scatter(
        bucket_keys[~is_dup], edges[~is_dup], docs[~is_dup], places[~is_dup]
    )
    is_dup[first_idx[is_dup]] = True
    salt = np.full(is_dup.sum(), bucket_keys.sum())
    yield buckets.scatter(salt, edges[is_dup], docs[is_dup], places[is_dup])


def _route_repeated_edges(
    edges: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: Buckets
) -> Columns:
    """Route each repeated edge, with its source coordinates, to its document's bucket."""
    first_idx = _first_occurrence_indices(edges, docs, places)
    dup_idx = np.flatnonzero(docs[first_idx] < docs)
    src_idx = first_idx[dup_idx]
    bucket_keys = arrays.mix64(
        arrays.mix64(docs[dup_idx]) ^ arrays.mix64(places[dup_idx] >> _NUMBER_BITS)
    )
    return buckets.scatter(
        bucket_keys, docs[dup_idx], places[dup_idx], docs[src_idx], places[src_idx]
    )


def _chain_edges(*edges: np.ndarray) -> Columns:
    order = np.lexsort((edges[1], edges[0]))
    distinct = order[arrays.run_offsets(edges[0][order], edges[1][order])[:-1]]
    docs, doc_pos, sources, src_pos = (column[distinct] for column in edges)
    steps = np.arange(len(docs))
    bounds = arrays.run_offsets(
        docs, sources, doc_pos - steps, src_pos - steps, src_pos // _TILE
    )
    run_starts = bounds[:-1]

    def unpack_coords(
        ids: np.ndarray, packed_positions: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        versions, word_idx = np.divmod(packed_positions[run_starts], 1 << _NUMBER_BITS)
        return (
            pa.StructArray.from_arrays([ids[run_starts], versions], ["id", "version"]),
            word_idx,
        )

    return (
        *unpack_coords(docs, doc_pos),
        *unpack_coords(sources, src_pos),
        np.diff(bounds),
    )


def _first_occurrence_indices(
    edges: np.ndarray, docs: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return the index of each edge's first occurrence, ordered by document and position."""
    rows = np.flatnonzero(arrays.is_duplicated(edges))
    rows = rows[np.lexsort((places[rows], docs[rows], edges[rows]))]
    bounds = arrays.run_offsets(edges[rows])
    first_idx = np.arange(len(edges))
    first_idx[rows] = np.repeat(rows[bounds[:-1]], np.diff(bounds))
    return first_idx


def _locate_paths(
    words: Words, paths: pa.ListArray, width: int
) -> tuple[np.ndarray, pa.StructArray, np.ndarray, np.ndarray]:
    """Return the row index, path and word span of each path that fits within its row's text."""
    rows = pc.list_parent_indices(paths).to_numpy()
    flat_paths = paths.flatten()
    starts = words.offsets[rows] + flat_paths.field("start").to_numpy()
    ends = words.offsets[rows] + flat_paths.field("end").to_numpy() + width - 1
    in_bounds = ends <= words.offsets[rows + 1]
    return (
        rows[in_bounds],
        flat_paths.filter(in_bounds),
        starts[in_bounds],
        ends[in_bounds],
    )


def _span_digests(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data, offsets = words.spaced
    spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
    view = memoryview(data)
    return pa.array(
        [blake2b(view[a:b], digest_size=16).hexdigest() for a, b in spans], pa.string()
    )


def _remove_verified_spans(
    texts: pa.Array, copies: pa.ListArray, width: int
) -> Columns:
    words = Words(texts)
    _, candidates, starts, ends = _locate_paths(words, copies, width)
    verified = np.asarray(
        pc.equal(_span_digests(words, starts, ends), candidates.field("digest"))
    )
    removed = arrays.span_mask(starts[verified], ends[verified], len(words))

    text_ends = words.byte_offsets[1:] - 1
    next_starts = np.append(words.starts[1:], len(words.raw))[: len(words)]
    sizes = np.minimum(next_starts, text_ends[words.owners]) - words.starts
    keep = np.ones(len(words.raw), bool)
    keep[text_ends] = keep[
        arrays.concat_ranges(words.starts[removed], sizes[removed])
    ] = False
    deduped_sizes = (
        np.diff(words.byte_offsets)
        - 1
        - arrays.row_sums(sizes * removed, words.offsets)
    )
    deduped_texts = arrays.to_string_array(
        words.raw[keep], arrays.sizes_to_offsets(deduped_sizes)
    )
    return (
        pc.if_else(texts.is_valid(), deduped_texts, None),
        words.counts,
        arrays.row_sums(removed, words.offsets),
        words.spans(removed),
    )

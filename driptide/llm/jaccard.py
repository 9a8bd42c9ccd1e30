"""Document similarity join and clustering by shingle Jaccard similarity, with no false negatives.

1. Deduplicate identical shingle sets, so exact duplicates add no cost to later steps.
2. Prune sets that have too many unshared shingles to be similar to any other set.
3. Compute `PartEnum` signatures for the rest. Only sets that share a signature can be similar. Each
   set drops its most frequent signatures, which are the empty ones and those from boilerplate.
4. Compare each set with the most representative set of each of its signatures. This connects a
   near-duplicate cluster of any size with a few comparisons per member.
5. If a signature still spans several components, compare its members outside the largest one with
   the rest in a tiled join. Size bounds and a parity sketch prune most pairs in the join condition.

Steps 4 and 5 find components without enumerating every link; the similarity join instead tiles all
members of a signature. Every link is verified on the full sets, using 64-bit shingle fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from driptide.llm import arrays
from driptide.llm.documents import join_results, positional_aliases, row_key
from driptide.llm.packed import PACK_SCHEMA, Buckets, scatter_to_buckets
from driptide.llm.partenum import PartEnum
from driptide.llm.tasks import Columns, map_column_batches
from driptide.llm.words import LOWER_CASE, Words
from driptide.operators.components import connected_components
from driptide.operators.joins import lookup_join
from driptide.workspace import settle

_ID_EXPR = "coalesce(key.id, 0) AS id"
_SKETCH_COLUMNS = [f"parity_{number}" for number in range(8)]
# Target number of a signature's members per tile. Each tile is compared within one task.
_TILE = 128


class SimilarityJoin(NamedTuple):
    """Documents with their duplicate classes, and the links between similar classes."""

    members: DataFrame
    links: DataFrame


def similarity_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoin:
    """Find all links as defined by `similarity_components`, grouping equal sets into one class.

    ``members`` is ``docs`` with ``n_shingles``, ``class_id`` (the smallest id with the same set)
    and ``n_links`` (the number of other linked rows, including duplicates). ``links`` has one row
    per pair of similar classes: the smaller id ``class_a``, ``class_b`` and their ``similarity``.
    Links grow quadratically with near-duplicate cluster size, which `similarity_components` avoids.

    A text that is null or has no words forms its own class and has no links. Null ids sort last.
    If an id maps to several texts, their classes can have the same id.
    """
    scheme = _make_signature_scheme(threshold)
    rows, sets, candidate_sets = _shingle_documents(docs, width, scheme)
    signatures = _with_tile_counts(
        _shared_signatures(candidate_sets, scheme).drop("centre"), candidate_sets
    )
    links = _verify_pairs(
        _find_candidate_pairs(signatures, signatures, "x.node < y.node", scheme),
        candidate_sets,
        scheme,
    )
    for side in "ab":
        class_lookup = sets.selectExpr(
            f"node AS {side}", f"key.id AS id_{side}", f"n_rows AS rows_{side}"
        )
        links = settle(lookup_join(links, class_lookup, side))

    neighbor_counts = (
        links.selectExpr("stack(2, a, rows_b, b, rows_a) AS (node, n_others)")
        .groupBy("node")
        .agg(F.sum("n_others").alias("n_others"))
    )
    classes = sets.join(neighbor_counts, "node", "left").selectExpr(
        "high", "low", "key AS head", "n_rows - 1 + coalesce(n_others, 0) AS n_links"
    )
    members = lookup_join(rows, settle(classes), ["high", "low"], "left").selectExpr(
        "key",
        "n_shingles",
        "coalesce(head, key).id AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
    sorted_ids = array_sort(array("id_a", "id_b"))
    return SimilarityJoin(
        join_results(docs, row_key(), settle(members)),
        links.select(
            sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b"), "similarity"
        ),
    )


def similarity_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` (in rows) to each document.

    Words are split on ASCII whitespace, and A-Z are lowercased. A document's set holds its distinct
    shingles of ``width`` words, or one shingle of all its words if there are fewer. Documents are
    linked if their Jaccard similarity is at least ``threshold``; ``component_id`` is the smallest
    ``doc_id`` in the connected component.

    A text that is null or has no words has an empty set and forms its own component. Rows with null
    or duplicate ids are linked by text as usual; a component with only null ids has a null id.
    """
    components = _compute_components(docs, width, threshold).selectExpr(
        "key", "n_shingles", "head.id AS component_id", "component_size"
    )
    return join_results(docs, row_key(), settle(components))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row of ``docs`` per component, as defined by `similarity_components`.

    Keeps the smallest id, with nulls last. Ties on both id and text are broken arbitrarily.
    """
    representative_keys = settle(
        _compute_components(docs, width, threshold).filter("key = head").select("key")
    )
    distinct_docs = docs.select(
        row_key().alias("key"), *positional_aliases(docs)
    ).dropDuplicates(["key"])
    return (
        distinct_docs.join(representative_keys.hint("merge"), "key", "semi")
        .drop("key")
        .toDF(*docs.columns)
    )


def _compute_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return ``n_shingles``, ``component_size`` and the component's ``head`` key per row key."""
    scheme = _make_signature_scheme(threshold)
    rows, sets, candidate_sets = _shingle_documents(docs, width, scheme)
    labels = _label_linked_sets(candidate_sets, scheme)
    sets = settle(
        _join_component_labels(sets, labels).select(
            "high", "low", "key", "n_rows", "component"
        )
    )
    representatives = sets.groupBy("component").agg(
        _min_key("key").alias("head"), F.sum("n_rows").alias("component_size")
    )
    members = lookup_join(
        sets.select("high", "low", "component"), settle(representatives), "component"
    )
    return lookup_join(rows, members, ["high", "low"], "left").selectExpr(
        "key",
        "n_shingles",
        "coalesce(head, key) AS head",
        "coalesce(component_size, 1) AS component_size",
    )


def _make_signature_scheme(threshold: float) -> PartEnum:
    return PartEnum(Fraction(threshold).limit_denominator(1_000_000))


def _shingle_documents(
    docs: DataFrame, width: int, scheme: PartEnum
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set digest, the `_distinct_sets`, and the candidate sets for linking."""
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.select(row_key().alias("key"), "text")
    summaries = map_column_batches(
        texts,
        partial(_summarize_shingle_sets, width=width),
        "key struct<id: bigint, text: bigint>, n_shingles bigint, high bigint, low bigint",
    )
    rows = settle(summaries.groupBy(*summaries.columns).agg(count("*").alias("n_rows")))
    sets = settle(
        _distinct_sets(rows.filter("n_shingles > 0"), _rarest_shingles(texts, width))
    )
    candidate_sets = sets.filter(
        _meets_threshold("n_shingles - n_unshared", "n_shingles", scheme)
    )
    return rows, sets, _with_shingles(candidate_sets, texts, width)


def _min_key(key: str) -> Column:
    return expr(f"min(struct({key}.id IS NULL, {key})).{key}")


def _meets_threshold(intersection: str, union: str, scheme: PartEnum) -> Column:
    """Check that ``intersection / union`` is at least the threshold, using integer arithmetic."""
    numerator, denominator = scheme.threshold.as_integer_ratio()
    return expr(f"{denominator}L * ({intersection}) >= {numerator}L * ({union})")


def _join_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _distinct_sets(rows: DataFrame, rarest_shingles: DataFrame) -> DataFrame:
    """Return one ``node`` per set, with its smallest ``key`` and a lower bound on unshared shingles.

    A shingle is unshared if its row count equals that of its set. Ids that map to several texts
    contribute nothing to the bound, because their shingles can't be attributed to a single set.
    """
    digest_columns = ["high", "low", "n_shingles"]
    unshared_counts = (
        rows.groupBy(expr(_ID_EXPR))
        .agg(
            count("*").alias("n_texts"),
            *(F.max(name).alias(name) for name in digest_columns),
        )
        .filter("n_texts = 1")
        .join(rarest_shingles, "id")
        .groupBy(*digest_columns, "n_rows")
        .agg(F.sum("n_credited").alias("n_unshared"))
    )
    return (
        rows.groupBy(*digest_columns)
        .agg(_min_key("key").alias("key"), F.sum("n_rows").alias("n_rows"))
        .join(unshared_counts, [*digest_columns, "n_rows"], "left")
        .fillna(0, "n_unshared")
        .withColumn("node", monotonically_increasing_id())
    )


def _rarest_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute each shingle's document frequency and assign the shingle to its smallest ``id``.

    Per id, ``n_rows`` is the lowest frequency and ``n_credited`` counts the shingles that have it.
    """
    buckets = Buckets.for_texts(texts)

    def count_in_block(ids: pa.Array, block: pa.Array) -> Iterator[Columns]:
        shingles, offsets = _shingle_sets(block, width)
        doc_ids = np.repeat(ids.to_numpy(), np.diff(offsets))
        shingles, *aggregates = _aggregate_shingles(
            shingles, doc_ids, np.ones_like(doc_ids)
        )
        # Shingles that collide in these 32 bits count as shared, which only reduces pruning.
        yield buckets.scatter(shingles, shingles >> np.uint64(32), *aggregates)

    def merge_counts(*columns: np.ndarray) -> Columns:
        _, doc_ids, frequencies = _aggregate_shingles(*columns)
        return buckets.scatter(arrays.mix64(doc_ids >> 8), doc_ids, frequencies)

    def count_rarest(doc_ids: np.ndarray, frequencies: np.ndarray) -> Columns:
        order = np.argsort(doc_ids)
        bounds = arrays.run_offsets(doc_ids[order])
        frequencies = frequencies[order]
        min_frequencies = np.minimum.reduceat(frequencies, bounds[:-1])
        n_rarest = arrays.row_sums(
            frequencies == np.repeat(min_frequencies, np.diff(bounds)), bounds
        )
        return doc_ids[order[bounds[:-1]]], min_frequencies, n_rarest

    frequency_packs = buckets.gather(
        scatter_to_buckets(texts.selectExpr(_ID_EXPR, "text"), count_in_block),
        merge_counts,
        PACK_SCHEMA,
    )
    return buckets.gather(
        frequency_packs, count_rarest, "id bigint, n_rows bigint, n_credited bigint"
    )


def _aggregate_shingles(
    shingles: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return distinct shingles in input order, each with its smallest doc id and total count."""
    order = np.argsort(shingles)
    group_starts = arrays.run_offsets(shingles[order])[:-1]
    min_ids, totals = np.zeros((2, len(shingles)), np.int64)
    min_ids[order[group_starts]] = np.minimum.reduceat(doc_ids[order], group_starts)
    totals[order[group_starts]] = np.add.reduceat(counts[order], group_starts)
    return [column[totals > 0] for column in (shingles, min_ids, totals)]


def _with_shingles(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return ``n_unshared``, ``size``, ``shingles`` and a parity sketch for each ``node``."""

    def shingle_and_sketch(
        nodes: pa.Array, n_unshared: pa.Array, block: pa.Array
    ) -> Iterator[Columns]:
        shingles, offsets = _shingle_sets(block, width)
        n_bits = 64 * len(_SKETCH_COLUMNS)
        bits = (
            arrays.owners(offsets) * n_bits
            + (shingles >> np.uint64(40)).view(np.int64) % n_bits
        )
        parities = np.packbits(np.bincount(bits, minlength=len(nodes) * n_bits) & 1)
        sketch = parities.view(np.int64).reshape(len(nodes), -1).T
        shingle_lists = arrays.to_list_array(offsets, shingles.view(np.int64))
        yield nodes, n_unshared, np.diff(offsets), shingle_lists, *sketch

    # The candidate keys grow with the corpus, so they are never broadcast.
    candidate_keys = sets.select("key", "node", "n_unshared").hint("merge")
    candidate_texts = candidate_keys.join(texts.dropDuplicates(["key"]), "key").drop(
        "key"
    )
    schema = "node bigint, n_unshared bigint, size bigint, shingles array<bigint>"
    return settle(
        map_column_batches(
            candidate_texts,
            shingle_and_sketch,
            schema + "".join(f", {name} bigint" for name in _SKETCH_COLUMNS),
        )
    )


def _shared_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each node's required shared signatures, with their ``centre`` and ``n_members``."""

    def compute_signatures(
        nodes: pa.Array, n_unshared: pa.Array, shingle_lists: pa.ListArray
    ) -> Iterator[Columns]:
        offsets = arrays.sizes_to_offsets(shingle_lists.value_lengths().to_numpy())
        rows, values, *rest = scheme.signatures(
            shingle_lists.flatten().to_numpy().view(np.uint64), offsets
        )
        yield nodes.take(rows), n_unshared.take(rows), values.view(np.int64), *rest

    schema = (
        "node bigint, n_unshared bigint, signature bigint, band bigint, n_spare bigint"
    )
    signatures = settle(
        map_column_batches(
            sets.select("node", "n_unshared", "shingles"), compute_signatures, schema
        )
    )
    # The set with the fewest unshared shingles is closest to the cluster's common source text.
    centre_sort_key = "shiftleft(n_unshared, 32) + hash(node)"
    centres = (
        signatures.groupBy("signature")
        .agg(
            expr(f"min_by(node, {centre_sort_key}) AS centre"),
            count("*").alias("n_members"),
        )
        .filter("n_members > 1")
    )
    most_common_first = Window.partitionBy("node", "band").orderBy(
        desc("n_members"), "signature"
    )
    return (
        lookup_join(signatures.drop("n_unshared"), settle(centres), "signature")
        .withColumn("rank", row_number().over(most_common_first))
        .filter("rank > n_spare")
        .select("node", "signature", "centre", "n_members")
    )


def _label_linked_sets(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the ``component`` label of every linked ``node``."""
    members = settle(_shared_signatures(sets, scheme))
    centre_pairs = members.filter("node != centre").selectExpr(
        "node AS a", "centre AS b"
    )
    links = _verify_pairs(centre_pairs, sets, scheme)
    labels = connected_components(links)

    extra_links = _verify_pairs(
        _pairs_across_components(members, labels, sets, scheme), sets, scheme
    )
    return (
        labels
        if extra_links.isEmpty()
        else connected_components(links.union(extra_links))
    )


def _pairs_across_components(
    members: DataFrame, labels: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return candidate pairs that share a signature but belong to different components."""
    members = settle(
        _join_component_labels(
            members.filter("node != centre AND n_members > 2"), labels
        )
    )
    main_components = (
        members.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            expr("max(struct(count, component)).component AS main"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    members = _with_tile_counts(
        lookup_join(members.drop("centre"), settle(main_components), "signature"), sets
    )
    dedup_condition = "y.component = y.main OR x.component < y.component"
    return _find_candidate_pairs(
        members.filter("component != main"), members, dedup_condition, scheme
    )


def _with_tile_counts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the set's sizes and sketch, and the signature's ``n_tiles``, to each member."""
    with_sketches = members.join(sets.drop("shingles"), "node")
    return settle(
        with_sketches.withColumn("n_tiles", expr(f"n_members DIV {_TILE} + 1"))
    )


def _find_candidate_pairs(
    probes: DataFrame, members: DataFrame, condition: str, scheme: PartEnum
) -> DataFrame:
    """Join probes ``x`` to members ``y`` on signature, pruning by size and sketch bounds."""
    assigned_tile = "pmod(xxhash64(node), n_tiles)"
    all_tiles = "explode(sequence(0, n_tiles - 1))"
    replicated_probes = probes.selectExpr("*", f"{all_tiles} AS tile").alias("x")
    tiled_members = members.selectExpr("*", f"{assigned_tile} AS tile").alias("y")

    # Each shingle in the symmetric difference of two sets flips one bit of the sketch.
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in _SKETCH_COLUMNS
    )
    max_overlap = "least(x.size - x.n_unshared, y.size - y.n_unshared)"
    join_condition = (
        expr("x.signature = y.signature AND x.tile = y.tile")
        & expr(condition)
        & _meets_threshold(max_overlap, f"x.size + y.size - {max_overlap}", scheme)
        & _meets_threshold(
            f"x.size + y.size - ({hamming_distance})",
            f"x.size + y.size + {hamming_distance}",
            scheme,
        )
    )
    return replicated_probes.join(tiled_members, join_condition).selectExpr(
        "x.node AS a", "y.node AS b"
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the distinct pairs ``a``, ``b`` whose exact ``similarity`` meets the threshold."""
    pairs = settle(
        pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    )
    if pairs.isEmpty():
        return pairs.withColumn("similarity", lit(None).cast("double"))
    for side in "ab":
        shingles = sets.selectExpr(f"node AS {side}", f"shingles AS of_{side}")
        pairs = lookup_join(pairs, shingles, side, "left")
    with_overlap = pairs.withColumn("common", F.size(array_intersect("of_a", "of_b")))
    union = "size(of_a) + size(of_b) - common"
    links = with_overlap.filter(_meets_threshold("common", union, scheme))
    return settle(links.selectExpr("a", "b", f"common / ({union}) AS similarity"))


def _summarize_shingle_sets(
    keys: pa.Array, texts: pa.Array, width: int
) -> Iterator[Columns]:
    shingles, offsets = _shingle_sets(texts, width)
    yield keys, np.diff(offsets), *_set_digests(shingles, offsets)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle fingerprints of each text, and their offsets."""
    words = Words(texts, LOWER_CASE)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    offsets = arrays.sizes_to_offsets(counts)
    shingles = np.empty(len(starts), np.uint64)
    for size in np.unique(widths[widths > 0]):
        mask = np.repeat(widths == size, counts)
        shingles[mask] = words.window_hashes(starts[mask], size)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = arrays.run_offsets(shingles, arrays.owners(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the high and low halves of each set's 128-bit digest."""
    sets = (
        shingles[start:end]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    )
    digests = b"".join(
        blake2b(shingle_set, digest_size=16).digest() for shingle_set in sets
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T

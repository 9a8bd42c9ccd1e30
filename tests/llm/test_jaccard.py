from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from driptide.llm import arrays, jaccard, packed, queries
from driptide.llm.jaccard import (
    drop_near_duplicates,
    similarity_components,
    similarity_join,
)
from driptide.llm.partenum import PartEnum
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    generate_text,
    read_stored_rows,
    sort_canonically,
    word_ngrams,
    split_words,
)


def get_shingles(text, width):
    words = split_words(lower_ascii(text))
    return frozenset(word_ngrams(words, min(width, len(words))) if words else ())


def brute_force_components(rows, width, threshold_percent):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels, inverted_index = list(range(len(rows))), defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for j, n_common in Counter(
            k for shingle in shingles for k in inverted_index[shingle]
        ).items():
            is_similar = 100 * n_common >= threshold_percent * (
                len(shingles) + len(shingle_sets[j]) - n_common
            )
            if is_similar and (old_label := labels[i]) != labels[j]:
                labels = [
                    labels[j] if label == old_label else label for label in labels
                ]
        for shingle in shingles:
            inverted_index[shingle].append(i)
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, row_label in zip(rows, labels) if row_label == label
        ]
        yield doc_id, len(shingles), min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


@settings(max_examples=300, deadline=None)
@given(
    percent=st.sampled_from([50, 80, 90, 100]),
    shape=st.sampled_from([(1, 0), (3, 1), (4, 1), (5, 2)]),
    n_common=st.integers(1, 400),
    data=st.data(),
)
def test_sets_at_threshold_share_enough_signatures(percent, shape, n_common, data):
    n_union = n_common * 100 // percent
    n_first_only = data.draw(st.integers(0, n_union - n_common))
    elements = arrays.mix64(np.arange(n_union) + data.draw(st.integers(0, 2**40)))
    first = elements[: n_first_only + n_common]
    second = elements[n_first_only:]
    set_ids, signatures, bands, n_spare = PartEnum(
        Fraction(percent, 100), *shape
    ).signatures(
        np.concatenate([first, second]), np.cumsum([0, len(first), len(second)])
    )
    in_shared_band = bands == max(bands[set_ids == 0].min(), bands[set_ids == 1].min())
    shared = set(signatures[in_shared_band & (set_ids == 0)]) & set(
        signatures[in_shared_band & (set_ids == 1)]
    )
    assert len(shared) > n_spare[in_shared_band].max()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 80)])
def test_components_match_brute_force_on_clusters_chains_and_edge_cases(
    spark, configured, monkeypatch, width, percent
):
    monkeypatch.setattr(packed, "BLOCK_BYTES", 100_000)
    texts = [
        apply_random_edits(generate_text(1, 90), n, n % 7, vocabulary=3)
        for n in range(400)
    ]
    texts += [generate_text(n, 1 + n % 14, vocabulary=12) for n in range(200)]
    texts += [generate_text(2, 60) + " " + generate_text(n, n % 30) for n in range(60)]
    texts += [
        generate_text(3, 200),
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 5, 50).upper(),
    ]
    chain = generate_text(3, 200)
    texts += [
        chain := apply_random_edits(chain, n, 2) for n in range(30)
    ] + EDGE_CASE_TEXTS * 2
    rows = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    rows += [
        (None, generate_text(3, 200)),
        (None, generate_text(8, 9)),
        (None, None),
        (5, generate_text(9, 9)),
        rows[0],
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = similarity_components(
            make_documents_df(spark, rows), width, percent / 100
        )
        assert sort_canonically(result.drop("text")) == sort_canonically(
            brute_force_components(rows, width, percent)
        )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 80)])
def test_similarity_join_returns_all_links_between_classes(
    spark, configured, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard, "_TILE", 16)
    texts = [
        apply_random_edits(generate_text(1, 90), n, n % 7, vocabulary=3)
        for n in range(150)
    ]
    texts += [
        generate_text(n, 1 + n % 14, vocabulary=12) for n in range(150)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 5, 50).upper(),
    ]
    rows = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    rows += [
        (None, generate_text(1, 91)),
        (None, generate_text(1, 90)),
        (None, None),
        (0, generate_text(1, 89)),
        rows[0],
    ]

    classes = defaultdict(list)
    n_links = Counter()
    links = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        classes[get_shingles(text, width)].append(doc_id)
    for a, b in combinations(filter(None, classes), 2):
        n_union = len(a) + len(b) - (n_common := len(a & b))
        if 100 * n_common >= percent * n_union:
            links.append((classes[a][0], classes[b][0], n_common / n_union))
            n_links.update({a: len(classes[b]), b: len(classes[a])})

    def build_member_row(doc_id, text):
        if not (shingles := get_shingles(text, width)):
            return doc_id, 0, doc_id, 0
        return (
            doc_id,
            len(shingles),
            classes[shingles][0],
            len(classes[shingles]) - 1 + n_links[shingles],
        )

    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = similarity_join(make_documents_df(spark, rows), width, percent / 100)
        assert len(links) > 50
        assert sort_canonically(result.links) == sort_canonically(links)
        assert sort_canonically(result.members.drop("text")) == sort_canonically(
            build_member_row(*row) for row in rows
        )


def test_similarity_join_of_empty_input_returns_no_rows(spark):
    members, links = similarity_join(
        make_documents_df(spark, []).withColumn("class_id", lit("old"))
    )
    assert members.columns == ["doc_id", "text", "n_shingles", "class_id", "n_links"]
    assert links.columns == ["class_a", "class_b", "similarity"]
    assert members.collect() == links.collect() == []


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    nine_words = generate_text(1, 9)
    ten_words = generate_text(1, 10)
    rows = [
        (3, ten_words),
        (2, nine_words),
        (2, nine_words),
        (None, ten_words),
        (4, generate_text(1, 7)),
        (5, ""),
        (6, None),
    ]
    extra_columns = {name: lit(name) for name in ("key", "component_id", "c0", "a.b")}
    docs = make_documents_df(spark, rows).withColumns(extra_columns)
    deduplicated_df = drop_near_duplicates(docs, width=1, threshold=0.9)
    assert deduplicated_df.columns == docs.columns
    assert sort_canonically(deduplicated_df) == [
        (*row, *extra_columns) for row in (rows[1], *rows[4:])
    ]


def test_empty_input_has_no_components(spark):
    result = similarity_components(
        make_documents_df(spark, []).withColumn("n_shingles", lit("old"))
    )
    assert result.columns == [
        "doc_id",
        "text",
        "n_shingles",
        "component_id",
        "component_size",
    ]
    assert result.collect() == []


def test_near_duplicate_components_match_brute_force(spark, medium_dir):
    expected = brute_force_components(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert sort_canonically(
        queries.near_duplicate_components(spark, medium_dir)
    ) == sort_canonically(expected)

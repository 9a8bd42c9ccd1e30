from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from driptide.llm import packed, queries
from driptide.llm.substrings import _build_unitigs, remove_repeated_spans
from driptide.llm.words import Words
from driptide.sources.tables import from_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_stored_rows,
    sort_canonically,
    word_ngrams,
    split_words,
)


def brute_force_span_removal(rows, width):
    """Yield the document ID, word count, removed word count and remaining text for each row."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in (
            word_ngrams(split_words(text), width) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, width)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + width))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def normalize_result(result_df):
    rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return sort_canonically((*row[:3], " ".join(split_words(row.text))) for row in rows)


def test_removes_later_duplicate_span_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, "é  x\na b\tc d\n\ny a b"), (3, None), (4, "A B C")]
    result_df = remove_repeated_spans(make_documents_df(spark, rows), width=3)
    assert sort_canonically(result_df) == [
        (1, "a b c d", 4, 0, []),
        (2, "é  x\ny a b", 9, 4, [(2, 6)]),
        (3, None, 0, 0, []),
        (4, "A B C", 3, 0, []),
    ]


@pytest.mark.parametrize("width", [1, 5])
def test_branching_graph_with_edge_cases_matches_brute_force(
    spark, configured, monkeypatch, width
):
    monkeypatch.setattr(packed, "BLOCK_BYTES", 30_000)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    rows = [(n, generate_text(n, n % 50, vocabulary=3)) for n in range(-20, 80)]
    rows += [(100 + n, apply_random_edits(passage, n, n % 4)) for n in range(450)]
    rows += [(600 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (700, long_text),
        (2**62, apply_random_edits(long_text, 3, 30)),
        (701, "the " * 900),
        (702, "the " * 700),
    ]
    rows += [(None, passage), (None, generate_text(5, 30)), (800, generate_text(5, 30))]
    rows += [(801, apply_random_edits(passage, n, 2)) for n in (1, 1, 2, 3)] + [
        (802, generate_text(6, 30))
    ] * 2
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = normalize_result(
            remove_repeated_spans(make_documents_df(spark, rows, 3), width)
        )
    assert result == sort_canonically(brute_force_span_removal(rows, width))


def test_unitigs_split_at_walk_boundaries(spark):
    schema = "source bigint, source_start bigint, n_edges bigint"
    walks_df = from_rows(
        spark, [(1, 0, 10), (1, 0, 10), (1, 4, 10), (1, 20, 1)], schema
    )
    assert sorted(_build_unitigs(walks_df).collect()) == [
        (1, 0, 4),
        (1, 4, 10),
        (1, 10, 14),
        (1, 20, 21),
    ]


def test_hash_collisions_do_not_remove_words(spark, monkeypatch):
    class ConstantHashWords(Words):
        def window_hashes(self, starts, width, variant=0):
            return np.zeros(len(starts), np.uint64)

    monkeypatch.setattr("driptide.llm.substrings.Words", ConstantHashWords)
    docs_df = make_documents_df(spark, [(n, generate_text(n, 30)) for n in range(5)])
    assert {row.n_removed for row in remove_repeated_spans(docs_df).collect()} == {0}


def test_empty_input_preserves_extra_columns(spark):
    docs_df = make_documents_df(spark, []).withColumns(
        {name: lit("x") for name in ("copies", "key", "n_words")}
    )
    result_df = remove_repeated_spans(docs_df)
    assert result_df.collect() == []
    assert result_df.columns[:4] == ["doc_id", "copies", "key", "text"]
    assert dict(result_df.dtypes)["n_words"] == "bigint"


def test_report_matches_brute_force(spark, medium_dir):
    expected = brute_force_span_removal(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), 13
    )
    digests = ((*row[:3], sha256(row[3].encode()).hexdigest()) for row in expected)
    assert sort_canonically(
        queries.repeated_span_removal(spark, medium_dir)
    ) == sort_canonically(digests)

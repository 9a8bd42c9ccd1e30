import re
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from driptide.llm import queries
from driptide.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contamination,
)
from driptide.sources.tables import from_rows
from driptide.workspace import shared_folder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    generate_text,
    read_stored_rows,
    sort_canonically,
    word_ngrams,
)


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_overlap(rows, items, matching=MatchConfig()):
    index_by_length = {}
    for item_id, text in items:
        length = min(matching.window, len(tokens(text)))
        for window in word_ngrams(tokens(text), length) if length else ():
            index_by_length.setdefault(length, {}).setdefault(window, set()).add(
                item_id
            )

    def find_matching_items(ngram):
        index = index_by_length[len(ngram)]
        if matching.containment == 1:
            return index.get(ngram, ())
        shingles = word_ngrams(ngram, width := min(matching.shingle, len(ngram)))
        scores = {
            w: sum(map(tuple.__eq__, shingles, word_ngrams(w, width))) / len(shingles)
            for w in index
        }
        return [
            n
            for w, score in scores.items()
            if score >= matching.containment
            for n in index[w]
        ]

    for doc_id, text in rows:
        words = tokens(text)
        hit_positions = set()
        matched_ids = set()
        for length in index_by_length:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if item_ids := find_matching_items(ngram):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def make_benchmark_df(spark, items):
    return from_rows(spark, items, "item_id bigint, text string")


def test_matching_ignores_case_and_punctuation(spark):
    docs = make_documents_df(
        spark, [(1, "So: WHAT-is\ntwo plus, I ask"), (2, "what is"), (3, "two plus")]
    )
    items = make_benchmark_df(spark, [(9, "What is two plus two?"), (10, "ask!")])
    assert sort_canonically(
        mark_contamination(docs, items, MatchConfig(window=4)).drop("text")
    ) == [
        (1, 7, 5, [(1, 5), (6, 7)], ["10", "9"], True),
        (2, 2, 0, [], [], False),
        (3, 2, 0, [], [], False),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    items = [(n % 40, generate_text(n, n % 23, vocabulary=3)) for n in range(60)]
    items += [
        (None, generate_text(1, 12)),
        (70, "w0 " * 40),
        items[5],
        *enumerate(EDGE_CASE_TEXTS, 80),
    ]
    rows = [(n, generate_text(-n - 99, n, vocabulary=3)) for n in range(120)] + [
        *enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, generate_text(1, 11))] * 2 + [
        (7, "w0 " * 20_000),
        (8, generate_text(2, 60_000) + " w1 w1"),
    ]
    tables = make_documents_df(spark, rows), make_benchmark_df(spark, items)
    result = mark_contamination(*tables, block_bytes=block_bytes)
    assert sort_canonically(result.drop("text", "hit_spans")) == sort_canonically(
        brute_force_overlap(rows, items)
    )


def test_partial_containment_of_whole_items_matches_brute_force(spark):
    matching = MatchConfig(window=1000, shingle=2, containment=0.7)
    items = [(n, generate_text(n, 11 + 5 * n)) for n in range(4)]
    rows = [
        (
            n,
            f"{generate_text(-n, 5)} {apply_random_edits(items[n % 4][1], n, n % 5)} x y",
        )
        for n in range(80)
    ]
    expected = sort_canonically(brute_force_overlap(rows, items, matching))
    assert 25 < sum(row[-1] for row in expected) < 70
    result = mark_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), matching
    )
    assert sort_canonically(result.drop("text", "hit_spans")) == expected


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    extra_columns = {name: lit(name) for name in ("contaminated", "hit_spans", "n_hit")}
    docs = make_documents_df(
        spark, [(1, "a leak"), (2, "clean"), (3, None)]
    ).withColumns(extra_columns)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "leak")]))
    assert sort_canonically(clean_df) == [
        (2, "clean", *extra_columns),
        (3, None, *extra_columns),
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 3
    assert (
        mark_contamination(
            docs.limit(0), make_benchmark_df(spark, [(1, "leak")])
        ).collect()
        == []
    )


def test_only_hits_are_materialized_between_blocks(spark, configured):
    def get_scratch_bytes():
        scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
        return sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))

    items = [(n, generate_text(n, 20)) for n in range(3)]
    clean_rows = [(n, generate_text(n, 5000)) for n in range(10, 50)] + [(None, None)]
    docs = make_documents_df(spark, clean_rows + items * 200)
    bytes_before = get_scratch_bytes()
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(
            docs, make_benchmark_df(spark, items), block_bytes=100
        )
        assert sort_canonically(clean_df) == sort_canonically(clean_rows)
    assert (
        get_scratch_bytes() - bytes_before
        < sum(len(text or "") for _, text in clean_rows) / 20
    )


def test_benchmark_overlap_matches_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3]).encode()).hexdigest(), row[4])
        for row in brute_force_overlap(
            rows, read_stored_rows(medium_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert sort_canonically(
        queries.benchmark_overlap(spark, medium_dir)
    ) == sort_canonically(expected)

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from driptide.llm import quality, queries
from driptide.llm.decision_lists import Condition, DecisionList, learn
from driptide.llm.documents import read
from driptide.sources.tables import from_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    sort_canonically,
    word_ngrams,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 3))
    starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 3))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(3)})
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def make_labels_df(spark, rows):
    return from_rows(spark, rows, "doc_id bigint, quality int")


def test_statistics_match_brute_force_on_edge_cases(spark):
    half_repeated = (
        generate_text(1, 15) + " " + generate_text(2, 30) + " " + generate_text(1, 15)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na \na\r\na",
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated[7:],
    ]
    texts += [generate_text(n, n, vocabulary=5).replace("w0 ", "\n") for n in range(80)]
    rows = [
        *enumerate(texts),
        (None, half_repeated),
        (None, half_repeated),
        (1, generate_text(3, 200_000, 150)),
    ]
    conflicting_columns = {name: lit("old") for name in ("n_words", "kept", "rule")}
    docs_df = make_documents_df(spark, rows).withColumns(conflicting_columns)
    result_df = quality.apply_quality_rules(
        quality.text_statistics(docs_df), DecisionList()
    )
    expected = [brute_force_quality_metrics(*row) for row in rows]
    assert sort_canonically(
        result_df.select(*BASE_COLUMNS, "base_failed")
    ) == sort_canonically(expected)


def test_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(9000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (
        features["c"] > 0.92
    )
    noisy_labels = true_labels ^ (rng.random(9000) < 0.05)
    rules = learn(
        {name: values[:6000] for name, values in features.items()}, noisy_labels[:6000]
    ).rules
    predictions = np.any(
        [np.all([c.holds(features) for c in rule], 0) for rule in rules], 0
    )
    assert (predictions == true_labels)[6000:].mean() > 0.99
    assert len(rules) <= 4


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            (Condition("a", True, 1.0), Condition("b", False, 1e-7)),
            (Condition("a", True, 0.0),),
        )
    )
    df = from_rows(
        spark, [(2.0, 0.0), (2.0, 5.0), (0.0, 0.0), (None, 0.0)], "a double, b double"
    )
    assert [row[0] for row in df.select(rules.first_match()).collect()] == [
        1,
        2,
        None,
        None,
    ]


def test_learned_rules_outperform_baseline_on_holdout_set(spark, large_dir):
    docs_df = read(spark, large_dir, "documents")
    labels_df = read(spark, large_dir, "labels")
    statistics_df = quality.text_statistics(docs_df, keep_text=False)
    rules = quality.learn_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1000
    )
    holdout_df = quality.apply_quality_rules(statistics_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    accuracy, baseline, good_doc_recall = (
        holdout_df.filter("NOT base_failed")
        .selectExpr(
            "avg(int(kept = (quality = 1)))",
            "avg(quality)",
            "avg(if(quality = 1, int(kept), NULL))",
        )
        .first()
    )
    assert accuracy > max(0.95, baseline + 0.03)
    assert good_doc_recall > 0.99


def test_learns_rule_from_dirty_labels_and_filter_preserves_columns(spark):
    rows = [
        (n, generate_text(n, 60).replace(" ", "## " if n % 3 == 0 else " "))
        for n in range(90)
    ]
    docs_df = make_documents_df(spark, [*rows, (None, None)]).withColumn(
        "kept", lit("mine")
    )
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (2, 1),
    ]
    rules = quality.learn_rules(docs_df, make_labels_df(spark, labels))
    assert list(map(len, rules.rules)) == [1]
    expected = [(*row, "mine") for row in rows if row[0] % 3]
    assert sort_canonically(
        quality.drop_low_quality(docs_df, rules)
    ) == sort_canonically(expected)


def test_training_computes_statistics_only_for_sampled_texts(spark, monkeypatch):
    n_processed = spark.sparkContext.accumulator(0)
    original_count = quality._count

    def count_spy(texts):
        n_processed.add(len(texts))
        return original_count(texts)

    monkeypatch.setattr(quality, "_count", count_spy)
    rows = [
        (n, generate_text(n, 60).replace(" ", "## " if n % 2 else " "))
        for n in range(400)
    ]
    labels_df = make_labels_df(spark, [(n, 1 - n % 2) for n in range(300)])
    rules = quality.learn_rules(
        make_documents_df(spark, rows), labels_df, max_examples=60
    )
    assert n_processed.value == 60
    assert rules.rules
    assert rules == quality.learn_rules(
        make_documents_df(spark, rows[::-1], 5), labels_df, max_examples=60
    )


def test_training_examples_are_deduplicated_by_doc_id(spark, monkeypatch):
    monkeypatch.setattr(
        quality.decision_lists, "learn", lambda features, is_low_quality: is_low_quality
    )
    docs_df = make_documents_df(
        spark, [(min(n, 2), generate_text(n, 60 + n)) for n in range(50)]
    )
    is_low_quality = quality.learn_rules(
        docs_df, make_labels_df(spark, [(0, 1), (1, 1), (2, 0)])
    )
    assert sorted(is_low_quality) == [False, False, True]


def test_empty_training_set_produces_no_rules(spark):
    docs_df = make_documents_df(spark, [])
    rules = quality.learn_rules(docs_df, make_labels_df(spark, []))
    assert rules == DecisionList()
    assert quality.drop_low_quality(docs_df, rules).collect() == []


def test_report_matches_brute_force(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir).collect()
    expected = [
        brute_force_quality_metrics(*row)
        for row in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert sort_canonically(row[:7] for row in result) == sort_canonically(expected)
    assert {(row.base_failed, row.kept) for row in result} == {(1, 0), (0, 0), (0, 1)}

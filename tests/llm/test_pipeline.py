"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import os

from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from driptide.sources.tables import from_rows
from tests.llm.texts import (
    WORD_TOKENIZER,
    make_documents_df,
    apply_random_edits,
    generate_text,
    sort_canonically,
)

EXTRA_COLUMNS = ("kept", "key", "contaminated", "gaps", "n_words")


def write_data_folder(spark, folder, rows, labels, items):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", expr("bigint(length(text))")
    )
    tables = {
        "documents": docs.withColumns({name: lit(name) for name in EXTRA_COLUMNS}),
        "labels": from_rows(spark, labels, "doc_id bigint, quality int"),
        "benchmark": from_rows(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 200)) for n in range(30)]
    clean_rows += [(None, generate_text(50, 60)), (0, generate_text(51, 50_000))]
    low_quality_rows = [
        (n, generate_text(n, 200).replace(" ", "$$ ")) for n in range(100, 130)
    ]
    duplicates = [
        clean_rows[1],
        (200, clean_rows[2][1]),
        (201, apply_random_edits(clean_rows[3][1], 1, 2)),
        (None, clean_rows[4][1]),
    ]
    contaminated_row = (
        300,
        f"{generate_text(60, 80)} {generate_text(61, 12).upper()}.",
    )
    credential_row = (400, f"{generate_text(70, 80)} password: made-up-value")
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicates,
        contaminated_row,
        credential_row,
        (500, None),
        (501, ""),
        (502, "la " * 99),
    ]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 120)]
    folder = write_data_folder(
        spark, tmp_path, rows, labels, [(1, generate_text(61, 30))]
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in [
        *clean_rows,
        (400, credential_row[1].replace("made-up-value", "[REDACTED]")),
    ]:
        token_ids = tokenizer.encode(text).ids
        expected.append(
            (doc_id, text, len(text), *EXTRA_COLUMNS, token_ids, len(token_ids))
        )
    assert sort_canonically(corpus_pipeline.run(spark, folder)) == sort_canonically(
        expected
    )


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [], []))
    assert result.columns == [
        "doc_id",
        "text",
        "n_chars",
        *EXTRA_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
    assert result.collect() == []

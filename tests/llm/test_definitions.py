"""Check that reports with fully specified results match their SQL definitions."""

import pytest

from driptide.definitions import get_query_sql
from driptide.llm import queries
from driptide.sources.tables import from_rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)

QUERIES_WITH_DEFINITIONS = [
    queries.repeated_span_removal,
    queries.near_duplicate_components,
    queries.benchmark_overlap,
    queries.archive_round_trip,
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    texts = EDGE_CASE_TEXTS * 2 + [
        apply_random_edits(generate_text(1, 200), n, n % 5) for n in range(20)
    ]
    texts += ["é" * 500, "e" * 999] * 2
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(1, 25).upper()),
        (100, generate_text(1, 2)),
    ]
    docs = make_documents_df(spark, enumerate(texts))
    tables = {
        "documents": docs,
        "pages": docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
        "benchmark": from_rows(spark, items, "item_id bigint, text string"),
    }
    data_dir = tmp_path_factory.mktemp("odd")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_DEFINITIONS)
def test_report_matches_sql_definition(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(query(spark, data_dir), run_sql(get_query_sql(query), data_dir))

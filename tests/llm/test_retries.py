"""Check that results are unchanged when every Python task fails once after producing its output."""

from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from driptide.llm import queries, warc
from driptide.llm.documents import read
from tests.compare import assert_same_rows


@pytest.fixture
def failing_once(monkeypatch, tmp_path):
    """Return a context manager that fails the first attempt of each ``mapInArrow`` task."""
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / f"{uuid4().hex}.lost").touch()
                raise ConnectionError("this attempt is lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    @contextmanager
    def inject_failures():
        with monkeypatch.context() as patch:
            patch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
            yield
        assert any(tmp_path.glob("*.lost"))

    return inject_failures


def chat_round_trip(spark, data_dir):
    return queries.chat_round_trip(read(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        chat_round_trip,
        queries.repeated_span_removal,
        queries.near_duplicate_components,
        queries.bpe_round_trip,
        queries.benchmark_overlap,
        queries.token_lengths,
        queries.archive_round_trip,
        queries.quality_verdicts,
    ],
)
def test_task_retries_do_not_change_report(spark, small_dir, failing_once, query):
    with failing_once():
        retried_result = query(spark, small_dir).toArrow()
    assert_same_rows(retried_result, query(spark, small_dir))


def test_index_excludes_archives_from_failed_attempts(
    spark, small_dir, failing_once, tmp_path
):
    pages_df = read(spark, small_dir, "pages")
    output_dir = tmp_path / "crawl"
    with failing_once():
        warc.write_archives(pages_df, str(output_dir))
    captures = warc.read_index(spark, str(output_dir)).collect()
    written_archives = {path.name for path in output_dir.glob("archives/*.warc.gz")}
    assert {capture.archive for capture in captures} < written_archives
    assert sorted(row.page_id for row in captures) == sorted(
        row.page_id for row in pages_df.collect()
    )

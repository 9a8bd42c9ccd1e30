"""Tests for WARC archives and the capture index. All pages are synthetic."""

import gzip
import re
from datetime import datetime, timedelta
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from driptide.llm import queries, warc
from driptide.llm.capture_index import (
    format_index_line,
    loser_tree_merge,
    merge_runs,
    url_key,
)
from driptide.sources.tables import from_rows
from tests.llm.texts import EDGE_CASE_TEXTS, read_stored_rows, sort_canonically

REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def make_pages_df(spark, rows):
    return from_rows(
        spark, rows, "page_id bigint, url string, html string, seen timestamp_ntz"
    )


def brute_force_records(rows):
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        matching_ids = [row[0] for row in rows if row[2] == html and row[0] is not None]
        is_revisit = (
            len(payload) >= 1000 and matching_ids and max(matching_ids) != page_id
        )
        type_and_reference = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTP://me@www.Example.org:80/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("https://m.example.org:8443", "org,example,m:8443)/"),
        ("example.org/é b\n.", "org,example)/%c3%a9%20b%0a."),
        (None, ")/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@given(st.text(":/?#@.a1 \n[]é"))
def test_url_key_is_printable_ascii_without_spaces(url):
    assert re.fullmatch("[!-~]+", url_key(url))


@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(line for run in runs for line in run)


def test_skewed_url_is_split_across_sorted_partitions(spark):
    urls = [f"http://{'hot' if n % 4 else n}.example.org/" for n in range(3000)]
    lines = [
        format_index_line(url, f"{n * 7919 % 3001:014d}", page_id=n)
        for n, url in enumerate(urls)
    ]
    runs_df = from_rows(
        spark, [(sorted(lines[n::7]),) for n in range(7)], "lines array<string>"
    )
    merged = sorted(merge_runs(runs_df, lines_per_part=300).collect())
    assert [row.line for row in merged] == sorted(lines)
    assert [row[3:5] for row in merged] == sorted(
        (row.url_key, row.timestamp) for row in merged
    )
    assert max(row.position for row in merged) < 750


def test_edge_case_pages_round_trip(spark, configured, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n" * 99,
        "<p>hot</p>" * 200,
    ]
    bodies = bodies * 2 + bodies[-1:] * 300 + ["<p>long</p>" * 300_000]
    base_time = datetime(2024, 3, 10, 2, 30)
    rows = [
        (n, f"http://example.org/{n % 9}", body, base_time - timedelta(n))
        for n, body in enumerate(bodies)
    ]
    rows += [
        (None, None, "é" * 500, None),
        *[(900, "a\r\nPage-ID: 1", "y" * 1000, None)] * 2,
    ]
    output_dir = str(tmp_path / "an archive")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pages_df = make_pages_df(spark, rows).withColumns(
            {n: lit(1) for n in ("payload", "content")}
        )
        warc.write_archives(
            pages_df, output_dir, captured_at="seen", archive_bytes=20_000
        )

    index_df = warc.read_index(spark, output_dir)
    records_df = warc.read_records(index_df, output_dir)
    assert sort_canonically(records_df.select(*REPORT_COLUMNS)) == sort_canonically(
        brute_force_records(rows)
    )
    assert sort_canonically(
        records_df.select("page_id", "captured_at")
    ) == sort_canonically((row[0], row[3] or datetime(1970, 1, 1)) for row in rows)
    history = (
        index_df.filter("url_key = 'org,example)/4'")
        .orderBy("part", "position")
        .collect()
    )
    assert [row.page_id for row in history] == list(range(4, len(bodies), 9))[::-1]

    paths = list((tmp_path / "an archive" / "archives").glob("*.warc.gz"))
    contents = b"".join(gzip.decompress(path.read_bytes()) for path in paths)
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", contents)
    referenced_ids = re.findall(rb"WARC-Refers-To: (\S+)", contents)
    assert (
        len(paths) > 3
        and len(record_ids) == len(rows)
        and set(referenced_ids) < set(record_ids)
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)


def test_reading_corrupt_archive_raises(spark, tmp_path):
    warc.write_archives(
        make_pages_df(spark, [(1, "http://example.org", "<p>", None)]), str(tmp_path)
    )
    (path,) = tmp_path.glob("archives/*.warc.gz")
    # Deliberately corrupt the archive.
    path.write_bytes(path.read_bytes()[:60] + bytes(400))
    with pytest.raises(PythonException):
        warc.read_records(
            warc.read_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert (
        warc.read_records(
            warc.read_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )


def test_report_matches_brute_force(spark, medium_dir):
    expected = brute_force_records(
        read_stored_rows(medium_dir, "pages", "page_id", "url", "html")
    )
    assert sort_canonically(
        queries.archive_round_trip(spark, medium_dir)
    ) == sort_canonically(expected)

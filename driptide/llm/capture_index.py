"""Build a web archive's capture index: one sorted CDXJ line per record, merged from sorted runs.

Each archive file has its own run of lines, sorted at write time. All runs are range-partitioned on
the same bounds, and a loser tree merges each partition's slices, so no line is sorted twice.
Range bounds are whole lines, so even the captures of a single URL can span many partitions.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from driptide.llm.tasks import Columns, arrow_schema, map_column_batches, to_batch

_URL = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_SAMPLES_PER_RANGE = 16
_MERGED_SCHEMA = "part int, position bigint, line string"
_DETAILS_SCHEMA = "url string, page_id bigint, digest string, archive string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """The key under which variants of a URL sort together, such as ``org,example)/a?x=1&y=2``.

    It is lower-case ASCII, without scheme, user, ``www``, default port or fragment. The host is
    reversed and the parameters are sorted. A null or empty URL has the key ``)/``.
    """
    parts = _URL.fullmatch(quote((url or "").strip(), _VISIBLE_ASCII).lower())
    host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", parts["host"]).strip(".").split("."))
    )
    is_default_port = parts["port"] in (None, "", _DEFAULT_PORTS.get(parts["scheme"]))
    port = "" if is_default_port else f":{parts['port']}"
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def format_index_line(url: str | None, timestamp: str, **details) -> str:
    """Format a CDXJ line that sorts lexicographically by URL key, then by 14-digit timestamp."""
    return f"{url_key(url)} {timestamp} {json.dumps({'url': url, **details})}"


def merge_runs(runs: DataFrame, lines_per_part: int = 250_000) -> DataFrame:
    """Merge each row's sorted ``lines`` into captures whose sort key is (``part``, ``position``).

    Each capture has its ``line`` and the fields parsed from it: ``url_key``, ``timestamp``,
    ``url``, ``page_id``, ``digest``, and the record's ``archive``, ``offset`` and ``length``.
    """
    range_bounds = runs.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(runs, lines_per_part)
    )
    schema = arrow_schema(_MERGED_SCHEMA)

    def split_runs(sorted_runs: pa.ListArray) -> Iterator[Columns]:
        for run in sorted_runs:
            if slices := list(_partition_run(run.as_py(), range_bounds.value)):
                yield list(zip(*slices))

    def merge_partition(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slices = [
            _iter_lines(lines.values) for batch in batches for lines in batch["lines"]
        ]
        merged, offset = loser_tree_merge(slices), 0
        while lines := list(islice(merged, 10_000)):
            positions = range(offset, offset := offset + len(lines))
            yield to_batch([[key[0].as_py()] * len(lines), positions, lines], schema)

    return (
        map_column_batches(
            runs.select("lines"), split_runs, "part int, lines array<string>"
        )
        .groupBy("part")
        .applyInArrow(merge_partition, _MERGED_SCHEMA)
        .selectExpr("*", "split(line, ' ', 3) AS words")
        .selectExpr("*", f"from_json(words[2], '{_DETAILS_SCHEMA}') AS details")
        .selectExpr(
            *schema.names, "words[0] AS url_key", "words[1] AS timestamp", "details.*"
        )
    )


def loser_tree_merge(runs: Iterable[Iterable[str]]) -> Iterator[str]:
    """Perform a stable k-way merge of sorted runs, with one comparison per tournament tree level.

    Each internal node stores the loser of its comparison, so advancing the winning run only
    repeats the comparisons on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)

    def read_next_entry(run_index: int) -> tuple[bool, str, int]:
        line = next(iterators[run_index], None)
        return line is None, line or "", run_index

    winners = [None] * n_runs + [
        read_next_entry(run_index) for run_index in range(n_runs)
    ]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    is_exhausted, line, run_index = winners[1] if n_runs else (True, "", 0)
    while not is_exhausted:
        yield line
        winner = read_next_entry(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        is_exhausted, line, run_index = winner


def _sample_range_bounds(
    runs: DataFrame, lines_per_part: int, max_partitions: int = 100_000
) -> list[str]:
    """Estimate the lower bound of every partition but the first from a small sample of lines."""
    n_lines = runs.agg(F.sum(size("lines"))).first()[0] or 0
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(max(-(-n_lines // lines_per_part), parallelism), max_partitions)
    stride = max(n_lines // (n_partitions * _SAMPLES_PER_RANGE), 1)
    lower_bounds = (
        runs.selectExpr("explode(lines) AS line")
        .filter(f"pmod(xxhash64(line), {stride}) = 0")
        .selectExpr("line", f"ntile({n_partitions}) OVER (ORDER BY line) AS part")
        .filter("part > 1")
        .groupBy("part")
        .agg(F.min("line").alias("line"))
    )
    return sorted(row.line for row in lower_bounds.collect())


def _partition_run(
    run: list[str], range_bounds: list[str]
) -> Iterator[tuple[int, list[str]]]:
    start = 0
    while start < len(run):
        partition_id = bisect_right(range_bounds, run[start])
        end = (
            bisect_left(run, range_bounds[partition_id], start)
            if partition_id < len(range_bounds)
            else len(run)
        )
        yield partition_id, run[start:end]
        start = end


def _iter_lines(lines: pa.Array) -> Iterator[str]:
    for start in range(0, len(lines), 256):
        yield from lines[start : start + 256].to_pylist()

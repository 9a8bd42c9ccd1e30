"""Detect and redact credentials using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns
identify a part on their own. Weak patterns, such as a user name, a host or a random-looking string,
produce too many false positives, so their matches are reported only if an interval join finds a
complementary part nearby in the same scope. That join shuffles only the candidates' positions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    encode,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from driptide.llm.documents import join_results, row_key, unique_column_name
from driptide.workspace import settle

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A Java regex whose first group captures a credential ``part`` at the end of the match.

    Matches are leftmost and non-overlapping. Captures shorter than ``min_length`` are dropped.
    ``cue`` is a cheaper prefilter regex that must match every text that ``pattern`` matches.
    A finding spans the capture group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    part: str
    pattern: str
    min_length: int = 1
    is_weak: bool = False
    cue: str | None = None
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
_BASE64 = "[A-Za-z0-9+/]"
_NAME_START = "(?<![A-Za-z0-9])"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSCODE_NAMES = "pass|pwd|pin|auth|key"
# Trying every name at every position is slow, so match ":" or "=" first and use a lookbehind.
_ASSIGNMENT_PREFILTER = f"""[:=](?<=(?i:{_SECRET_NAMES}|{_PASSCODE_NAMES}|["' ]).)"""

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        6,
        cue=_ASSIGNMENT_PREFILTER,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", cue="AKIA"),
    Detector("hex", SECRET, "([0-9a-f]{24,})"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        f"{_NAME_START}(?i:user(?:_?name)?|login|(?:client|account|app|key)_?id)"
        f"{_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]+)",
        min_length=3,
        is_weak=True,
    ),
    Detector(
        "passcode",
        SECRET,
        f"""{_NAME_START}(?i:{_PASSCODE_NAMES}){_ASSIGNMENT_PATTERN}([^\\s"',;]+)""",
        min_length=4,
        is_weak=True,
        cue=_ASSIGNMENT_PREFILTER,
    ),
    Detector(
        "opaque",
        SECRET,
        f"(?<!{_BASE64})(?={_BASE64}{{32}})"
        f"(?={_BASE64}*[0-9])(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])({_BASE64}+={{0,2}})",
        is_weak=True,
        cue="[+-z]{32}",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        f"""(?:://|{_NAME_START}(?i:host|server|endpoint){_ASSIGNMENT_PATTERN})([^\\s"'<>,;]+)""",
        min_length=4,
        is_weak=True,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A scope ends at a blank line or at a section header such as "[staging]".
_SCOPE_END = Detector(
    "scope", "", r"(\n)(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n)"
)
_FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, linked_to: array<bigint>>>"
)


def find_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Add ``findings`` with the ``kind``, ``start``, ``end`` and ``linked_to`` of each part found.

    Positions are zero-based code point offsets with an exclusive end. Findings are sorted by start,
    then by detector order. ``linked_to`` holds the start offsets of complementary parts: a secret
    is linked to an identifier or endpoint if they share a scope, don't overlap, and are at most
    ``reach`` characters apart.

    Null and empty texts have no findings. Each row is evaluated on its own text, regardless of id.
    """
    fields = ["start", "detector", "kind", "end", "linked_to"]
    findings_sql = "transform(found, f -> struct(f.kind, f.start, f.end, f.linked_to))"
    findings_by_doc = (
        _compute_findings(docs, detectors, reach)
        .groupBy("key")
        .agg(sort_array(collect_list(struct(*fields))).alias("found"))
        .select("key", expr(findings_sql).cast(_FINDINGS_TYPE).alias("findings"))
    )
    joined = join_results(docs, row_key(), settle(findings_by_doc))
    return joined.withColumn(
        "findings", coalesce("findings", array().cast(_FINDINGS_TYPE))
    )


def redact_credentials(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
) -> DataFrame:
    """Replace every span detected by `find_credentials` with ``placeholder``.

    Overlapping or adjacent findings share one placeholder. Texts without findings, including nulls,
    are unchanged. Only documents that pass the prefilter are shuffled.
    """
    is_candidate = _may_have_findings(detectors)
    candidate_docs = settle(docs.filter(is_candidate))

    doc_window = Window.partitionBy("key").orderBy("start", "detector")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_sql = "CASE WHEN start > coalesce(reached, -1) THEN array(coalesce(reached, 0), start) END"
    gaps_col = unique_column_name(docs, "gaps")
    gaps = (
        _compute_findings(candidate_docs, detectors, reach)
        .withColumn("reached", prev_max_end)
        .groupBy("key")
        .agg(
            expr(
                f"array_append(sort_array(collect_list({gap_sql})), array(max(end), NULL))"
            )
        )
        .toDF("key", gaps_col)
    )
    redacted_text = array_join(
        _extract_substrings(col("text"), col(gaps_col)), placeholder
    )
    return (
        join_results(candidate_docs, row_key(), settle(gaps))
        .withColumn(
            "text", when(isnull(gaps_col), col("text")).otherwise(redacted_text)
        )
        .drop(gaps_col)
        .union(docs.filter(~is_candidate))
    )


def _may_have_findings(detectors: Sequence[Detector]) -> Column:
    """Build a prefilter predicate. A text has findings only if it has a secret or a strong match."""
    patterns = dict.fromkeys(
        d.cue or d.pattern for d in detectors if d.part == SECRET or not d.is_weak
    )
    return reduce(or_, map(col("text").rlike, patterns), lit(False)).eqNullSafe(True)


def _compute_findings(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return one row per finding, with its document's ``key``."""
    if reach < 1:
        raise ValueError("reach must be at least 1")
    candidates = settle(
        _find_candidates(docs.filter(_may_have_findings(detectors)), detectors)
    )

    def explode_bins(margin: int) -> DataFrame:
        # A detector's matches never overlap, so bins stay small even in very long scopes.
        bins_sql = (
            f"sequence((start - {margin}) DIV {reach}, (end + {margin}) DIV {reach})"
        )
        return candidates.withColumn("bin", explode(expr(bins_sql)))

    join_condition = expr(f"""x.key = y.key AND x.scope = y.scope AND x.bin = y.bin
        AND (x.part = '{SECRET}') != (y.part = '{SECRET}')
        AND greatest(x.start - y.end, y.start - x.end) BETWEEN 0 AND {reach}""")
    return (
        explode_bins(reach)
        .alias("x")
        .join(explode_bins(0).alias("y"), join_condition, "left")
        .groupBy("x.key", "x.detector", "x.kind", "x.is_weak", "x.start", "x.end")
        .agg(sort_array(collect_set("y.start")).alias("linked_to"))
        .filter("NOT is_weak OR size(linked_to) > 0")
    )


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each match that meets ``min_length``, with its ``start``, ``end`` and ``scope`` index."""
    all_detectors = [*detectors, _SCOPE_END]
    matches = concat(
        *(_extract_matches(col("text"), *pair) for pair in enumerate(all_detectors))
    )
    detector_cols = {
        field: lit([getattr(detector, field) for detector in all_detectors])[
            col("detector")
        ]
        for field in ("kind", "part", "min_length", "is_weak")
    }
    doc_window = Window.partitionBy("key")
    end = F.sum("advance").over(Window.partitionBy("key", "detector").orderBy("number"))
    is_scope_end = col("detector") == len(detectors)
    return (
        docs.select(row_key().alias("key"), "text")
        .select("key", inline(matches))
        .distinct()
        .withColumns({"end": end, **detector_cols})
        .withColumn("start", col("end") - col("width"))
        .withColumn("scope", count_if(is_scope_end).over(doc_window.orderBy("start")))
        .filter(~is_scope_end & (col("length") >= col("min_length")))
        .select("key", "scope", "detector", "kind", "part", "is_weak", "start", "end")
    )


def _extract_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return each match's capture ``length``, span ``width`` and ``advance`` from the previous end.

    Spark doesn't expose match offsets, so each match is also extracted with the text preceding it.
    """
    values = regexp_extract_all(text, lit(detector.pattern), 1)
    strides = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{detector.pattern})"), 0)
    match_arrays = [values.alias("value"), strides.alias("stride")]
    if detector.whole_match:
        match_arrays.append(
            regexp_extract_all(text, lit(detector.pattern), 0).alias("whole")
        )
    matches = transform(
        arrays_zip(*match_arrays),
        lambda match, match_index: struct(
            lit(detector_index).alias("detector"),
            match_index.alias("number"),
            length(match["value"]).alias("length"),
            length(match["whole" if detector.whole_match else "value"]).alias("width"),
            length(match["stride"]).alias("advance"),
        ),
    )
    return when(text.rlike(detector.pattern), matches).otherwise(array())


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``[start, end]`` span. A null end means the end of the text.

    ``substring`` scans from the start of the string on every call, which is quadratic for a long
    text with many spans. UTF-32 is fixed-width, so positions map directly to byte offsets.
    """
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def extract_span(utf32: Column, span: Column) -> Column:
        n_bytes = coalesce(4 * (span[1] - span[0]), length(utf32))
        span_bytes = substring(utf32, 4 * span[0] + 1, n_bytes)
        return decode(concat(byte_order_mark, span_bytes), "UTF-32")

    encoded_once = array(encode(make_valid_utf8(text), "UTF-32"))
    return transform(
        encoded_once, lambda utf32: transform(spans, lambda s: extract_span(utf32, s))
    )[0]

"""All credentials in these tests are fake."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import lit

from driptide.llm import queries
from driptide.llm.credentials import (
    DETECTORS,
    SECRET,
    find_credentials,
    redact_credentials,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_stored_rows,
    sort_canonically,
)

ACCESS = "AKIA" + "TEST1234" * 2
OPAQUE = "Fake0" * 8
HEX = "0123456789abcdef" * 2


def strong_spans(text, whole_match=False):
    key_pattern = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            f"""(?ai)({key_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_findings(text, max_distance):
    """Yield the expected findings by comparing all pairs of candidate matches."""
    candidates = [
        (match.start(1), detector_index, match.end(1), detector)
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.min_length
    ]
    for start, _, end, detector in sorted(candidates):
        linked_starts = {
            other_start
            for other_start, _, other_end, other_detector in candidates
            if (detector.part == SECRET) != (other_detector.part == SECRET)
            and 0 <= max(start - other_end, other_start - end) <= max_distance
            and not re.search(
                r"\n *\n", text[min(start, other_start) : max(start, other_start)]
            )
        }
        if linked_starts or not detector.is_weak:
            yield detector.kind, start, end, sorted(linked_starts)


def findings(spark, texts, **options):
    rows = find_credentials(
        make_documents_df(spark, enumerate(texts)), **options
    ).collect()
    return [list(map(tuple, row.findings)) for row in sorted(rows)]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"{OPAQUE} stands alone": [],
        "user=robin host=db.example.test": [],
        f"pwd=hunter2 {OPAQUE}": [],
        f"https://example.test/{OPAQUE}": [],
        f"{ACCESS} {OPAQUE}": ["access", "opaque"],
        "DB_USER: robin\npwd=hunter2\nhost=db.example.test": [
            "account",
            "passcode",
            "endpoint",
        ],
        f"user=robin token={HEX}": ["account", "assign", "hex"],
        f"{ACCESS}\n \n{OPAQUE}": ["access"],
        f"[live]\n{ACCESS}\n[staging]\n{OPAQUE}": ["access"],
        ACCESS + " " * 200 + OPAQUE: ["access", "opaque"],
        ACCESS + " " * 201 + OPAQUE: ["access"],
    }
    assert [[span[0] for span in spans] for spans in findings(spark, cases)] == [
        *cases.values()
    ]


def test_findings_match_brute_force_on_random_texts(spark):
    fragments = [
        ACCESS,
        OPAQUE,
        HEX,
        HEX[:23],
        "AKIA",
        "TOKEN",
        "api_key",
        "ſecret",
        "passwd",
        "user",
    ]
    fragments += [
        "pwd",
        "host",
        "://",
        *"===::\"'  \n\n😀é",
        "abc",
        "robin",
        " " * 25,
        "\n\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(1500)]
    actual = findings(spark, texts, reach=30)
    assert actual == [list(brute_force_findings(text, 30)) for text in texts]
    strong_findings = [
        [f[:3] for f in spans if f[0] in ("assign", "access", "hex")]
        for spans in actual
    ]
    assert strong_findings == list(map(strong_spans, texts))


def test_redaction_replaces_only_findings_in_edge_case_and_long_rows(spark, configured):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = [
        (1, f'{bom}😀 token = "{HEX}"{bom} é', f'{bom}😀 token = "#"{bom} é'),
        (1, f"{HEX}{ACCESS}{bom}x {HEX}", f"#{bom}x #"),
        *[(None, "login=robin pin=4711", "login=# pin=#")] * 2,
        (2, f"é {HEX}\n" * 20_000, "é #\n" * 20_000),
        *((3, text, text) for text in EDGE_CASE_TEXTS[:-1]),
    ]
    extra_columns = {name: lit(name) for name in ("key", "gaps", "findings", "start")}
    docs = make_documents_df(spark, [row[:2] for row in cases]).withColumns(
        extra_columns
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = redact_credentials(docs, placeholder="#")
        assert result.columns == docs.columns
        assert sort_canonically(result) == sort_canonically(
            (n, redacted, *extra_columns) for n, _, redacted in cases
        )


def test_empty_tables_and_texts_have_no_findings(spark):
    assert findings(spark, []) == []
    assert findings(spark, [None, ""]) == [[], []]


def test_credential_scan_includes_key_name_in_assignment_span(spark, tmp_path):
    cases = {
        '😀 Token = "abcdef"': (1, 0, 0, "assign:2:17"),
        "password=short": (0, 0, 0, ""),
        f"passwd :{HEX} {ACCESS}": (1, 1, 1, "assign:0:40,hex:8:40,access:41:61"),
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_canonically(queries.credential_scan(spark, str(tmp_path))) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_credential_scan_matches_brute_force(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = strong_spans(text, whole_match=True)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    report = queries.credential_scan(spark, medium_dir)
    assert sort_canonically(report.drop("spans")) == sort_canonically(expected)

"""Read, write and parse CSV exports of intake rows.

Spark's CSV reader accepts malformed quoting and doesn't report why it rejected a line, so lines
are read as text and validated here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from driptide.functions.columns import apply_expr_template, sql_literal
from driptide.sources.schemas import EVENT_COLUMNS

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_HEADER_PREFIX = "subject_id,"

# Required format per type. Casts alone would also accept padding, NaN or a date without a time.
_VALUE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
_TYPED_FIELD_PATTERNS = {
    dtype: f'(?:{pattern}|"(?:{pattern})?"|)'
    for dtype, pattern in _VALUE_PATTERNS.items()
}

_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(EVENT_COLUMNS)) + r"\z"
_TYPED_RECORD_PATTERN = (
    r"\A"
    + ",".join(
        _TYPED_FIELD_PATTERNS.get(dtype, _FIELD_PATTERN)
        for dtype in EVENT_COLUMNS.values()
    )
    + r"\z"
)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of every file under ``folder`` as ``file_name`` and ``raw_line``."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


def write_export_folder(lines: DataFrame, folder: str) -> None:
    """Restore archived lines as one text file per ``file_name``, in ``line_id`` order.

    Null lines and lines containing a line break can't be written as one line and are dropped. Each
    file is written by a single task whose sort can spill to disk; reads are still parallel.
    """
    (
        lines.filter(~col("raw_line").rlike(r"[\r\n]"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "raw_line")
        .write.partitionBy("file_name")
        .text(folder)
    )


def is_skipped() -> Column:
    """Return whether ``raw_line`` is a header, empty or null."""
    return expr(
        f"coalesce(raw_line, '') = '' OR startswith(raw_line, {sql_literal(_HEADER_PREFIX)})"
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding ``line_status`` and the twelve typed intake columns.

    The status is the first match among ``skipped``, ``bad_shape`` (a line break, malformed
    quoting or the wrong field count), ``bad_value`` (an unparseable id, timestamp or number) and
    ``ok``. Only ``ok`` lines have values. Empty fields are null, and text is kept as written.
    """
    fields = when(
        col("raw_line").rlike(_TYPED_RECORD_PATTERN), _split_fields(col("raw_line"))
    )
    typed_columns = {}
    validity_checks = ["_fields IS NOT NULL"]
    for index, (name, dtype) in enumerate(EVENT_COLUMNS.items()):
        field_expr = f"_fields[{index}]"
        typed_columns[name] = expr(
            f"if({field_expr} = '', NULL, try_cast({field_expr} AS {dtype}))"
        )
        is_valid = (
            f"abs({name}) < double('inf')"
            if dtype == "double"
            else f"{name} IS NOT NULL"
        )
        validity_checks.append(f"({field_expr} = '' OR {is_valid})")
    status = (
        when(expr(" AND ".join(validity_checks)), "ok")
        .when(is_skipped(), "skipped")
        .when(col("raw_line").rlike(_RECORD_PATTERN), "bad_value")
        .otherwise("bad_shape")
    )
    # The generator blocks predicate pushdown, so each line is split once despite downstream filters.
    return (
        lines.withColumn("_fields", explode(array(fields)))
        .withColumns(typed_columns)
        .withColumn("line_status", status)
        .select(
            *lines.columns,
            "line_status",
            *apply_expr_template("if(line_status = 'ok', {0}, NULL)", EVENT_COLUMNS),
        )
    )


def _split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted fields. Most lines have no quotes and use a plain split."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    unquoted = transform(
        raw_fields, lambda field: regexp_replace(field, r'\A"|"("|\z)', "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))

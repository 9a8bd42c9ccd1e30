"""Generate the build as a plain Spark SQL script, for users who can only submit SQL."""

from driptide.functions.clock import HOUR, WEEK
from driptide.functions.columns import sql_literal, quoted
from driptide.jobs.build import AMOUNTS_TABLE, RATES_TABLE
from driptide.sources.catalog import quote_identifier
from driptide.sources.tables import is_path
from driptide.spec import DEFAULT_SPEC, IntakeSpec


def build_script(
    source: str,
    namespace: str,
    location: str | None = None,
    spec: IntakeSpec = DEFAULT_SPEC,
) -> str:
    """Join the output of `build_statements` into a single SQL script."""
    return "\n".join(
        f"{sql};\n" for sql in build_statements(source, namespace, location, spec)
    )


def build_statements(
    source: str,
    namespace: str,
    location: str | None = None,
    spec: IntakeSpec = DEFAULT_SPEC,
) -> list[str]:
    """Return statements that create a new ``namespace`` with both tables derived from ``source``.

    The SQL runs without this library and, like it, processes each series one week at a time.
    """
    source_table = (
        f"parquet.{quoted(source)}" if is_path(source) else quote_identifier(source)
    )
    rates_table, amounts_table = (
        quote_identifier(f"{namespace}.{name}") for name in (RATES_TABLE, AMOUNTS_TABLE)
    )
    location_clause = f" LOCATION {sql_literal(location)}" if location else ""
    return [
        f"CREATE SCHEMA {quote_identifier(namespace)}{location_clause}",
        f"CREATE TABLE {rates_table} USING parquet AS\n{_build_rates_sql(source_table, spec)}",
        f"CREATE TABLE {amounts_table} USING parquet AS\n{_build_amounts_sql(rates_table, spec)}",
    ]


def _build_rates_sql(source_table: str, spec: IntakeSpec) -> str:
    keys = ", ".join(map(quoted, spec.keys))
    bigint_keys = ", ".join(
        f"CAST({key} AS bigint) AS {key}" for key in map(quoted, spec.keys)
    )
    when_clauses = "".join(
        f"\n             WHEN {sql_literal(label)} THEN {sql_literal(category)}"
        for label, category in spec.category_by_label.items()
    )
    category_expr = sql_literal(spec.default_category)
    if when_clauses:
        category_expr = f"CASE ordercategoryname{when_clauses}\n             ELSE {category_expr} END"
    return f"""\
WITH administrations AS (
    SELECT {bigint_keys},
           starttime,
           ordercategorydescription <=> {sql_literal(spec.point_dose)} AS is_point,
           if(is_point, starttime + INTERVAL '{spec.spread_minutes}' MINUTE, endtime) AS stoptime,
           if(is_point, amount * {HOUR / spec.spread_minutes}D, rate) AS flow,
           if(is_point, {sql_literal(spec.hourly_unit)}, rateuom) AS unit,
           {category_expr} AS category
    FROM {source_table}
    WHERE amountuom = {sql_literal(spec.amount_unit)}
      AND ordercategoryname != {sql_literal(spec.excluded_label)}
), changes AS (
    SELECT {keys}, {_minute_index_sql("instant")} DIV {WEEK} AS week, instant,
           {_per_category_sql("sum(delta) FILTER (WHERE category = {text}) AS {name}", spec)}
    FROM administrations
    LATERAL VIEW stack(2, starttime, flow, stoptime, -flow) AS instant, delta
    WHERE flow IS NOT NULL
    GROUP BY {keys}, instant, unit
), openings AS (
    SELECT {keys}, week, CAST(NULL AS timestamp_ntz) AS instant,
           {_per_category_sql("sum(sum({name})) OVER earlier_weeks AS {name}", spec)},
           lead(min(instant)) OVER (PARTITION BY {keys} ORDER BY week) AS next_instant
    FROM changes
    GROUP BY {keys}, week
    WINDOW earlier_weeks AS (
        PARTITION BY {keys} ORDER BY week
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), segments AS (
    SELECT is_change, {keys},
           instant AS starttime,
           if(lead(true) OVER in_week, lead(instant) OVER in_week, first(next_instant) OVER in_week)
               AS endtime,
           {_per_category_sql("coalesce(sum({name}) OVER in_week, 0) AS {name}", spec)}
    FROM (SELECT false AS is_change, * FROM openings UNION ALL SELECT true, *, NULL FROM changes)
    WINDOW in_week AS (PARTITION BY {keys}, week ORDER BY is_change, instant)
)
SELECT * EXCEPT (is_change), {_total_sql(spec)} AS total_rate
FROM segments
WHERE is_change"""


def _build_amounts_sql(rates_table: str, spec: IntakeSpec) -> str:
    return f"""\
WITH timed AS (
    SELECT *, ({_minute_index_sql("endtime")}
             - {_minute_index_sql("starttime")}) / {HOUR} AS hours
    FROM {rates_table}
), delivered AS (
    SELECT {", ".join(map(quoted, spec.keys))}, starttime, endtime,
           {_per_category_sql("{name} * hours AS {name}", spec)}
    FROM timed
)
SELECT *, {_total_sql(spec)} AS total_amount
FROM delivered"""


def _per_category_sql(template: str, spec: IntakeSpec) -> str:
    exprs = (
        template.format(name=quoted(name), text=sql_literal(name))
        for name in spec.categories
    )
    return ",\n           ".join(exprs)


def _total_sql(spec: IntakeSpec) -> str:
    return " + ".join(map(quoted, spec.categories))


def _minute_index_sql(timestamp_col: str) -> str:
    """Return SQL for the minute index of a TIMESTAMP_NTZ, independent of the session time zone."""
    return f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL '1' MINUTE"

"""Helpers for building expressions over many columns.

Timelines are wide, and every ``Column`` operation is a call into the JVM. Using one SQL expression
per column builds the same plan several times faster.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_expr_template(template: str, names: Iterable[str]) -> list[Column]:
    """Apply ``template`` to each column, keeping its name. ``{0}`` is the column placeholder."""
    return [
        expr(f"{template.format(quoted(name))} AS {quoted(name)}") for name in names
    ]


def replace_each(df: DataFrame, template: str, names: Iterable[str]) -> DataFrame:
    """Replace each named column with ``template``, where ``{0}`` is the column placeholder."""
    return df.withColumns({name: expr(template.format(quoted(name))) for name in names})


def sum_columns(names: Iterable[str]) -> Column:
    """Sum the columns from left to right. The result is null if any input is null."""
    return expr(" + ".join(map(quoted, names)))


def isin_integers(name: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for a long list of integers as a single SQL expression."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return expr(f"{quoted(name)} IN ({in_list})" if in_list else "false")

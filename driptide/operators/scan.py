"""Skew-resistant window functions for keys that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. `scan` produces the same
results by splitting each key into blocks of consecutive rows:

1. each block is aggregated to one summary row;
2. a window over the summaries computes the values carried in from the other blocks;
3. those values are prepended to the block as a header row, and a regular window over
   (key, block) computes the final result.

For any key, a window partition holds only one block or one summary per block. No join is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType, TimestampNTZType

from driptide.functions.clock import WEEK, to_period_index, to_minute_index
from driptide.functions.columns import quoted

_PRECEDING_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_CUMULATIVE_FRAME = "OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_UNBOUNDED_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_FIRST_VALUE = "first({value}) " + _CUMULATIVE_FRAME
_NEXT_NON_NULL = "lead({value}) IGNORE NULLS OVER ({window})"
_PREVIOUS_NON_NULL = "last({value}) IGNORE NULLS " + _PRECEDING_FRAME
# min_by and max_by skip rows with a null order value. Those sort first, so handle them separately.
_NULL_ORDER_VALUE = "max({value}) FILTER (WHERE {order} IS NULL)"
_BY_ORDER_ARGS = "({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
_FIRST_OF_BLOCK = f"coalesce({_NULL_ORDER_VALUE}, min_by{_BY_ORDER_ARGS})"
_LAST_OF_BLOCK = f"coalesce(max_by{_BY_ORDER_ARGS}, {_NULL_ORDER_VALUE})"


@dataclass(frozen=True)
class ScanFunction:
    """A window function over the ``source`` column, with a SQL template for each `scan` step."""

    source: str
    summary: str
    across_blocks: str
    within_block: str


def running_sum(source: str) -> ScanFunction:
    """Compute the cumulative sum up to and including the current row and its ties."""
    sum_sql = "sum({value}) "
    return ScanFunction(
        source, sum_sql, sum_sql + _PRECEDING_FRAME, sum_sql + _CUMULATIVE_FRAME
    )


def last_non_null(source: str) -> ScanFunction:
    """Get the last non-null value up to and including the current row and its ties."""
    last_value_sql = "last({value}) IGNORE NULLS " + _CUMULATIVE_FRAME
    return ScanFunction(source, _LAST_OF_BLOCK, _PREVIOUS_NON_NULL, last_value_sql)


def previous_non_null(source: str) -> ScanFunction:
    """Get the last non-null value before the current row."""
    return ScanFunction(source, _LAST_OF_BLOCK, _PREVIOUS_NON_NULL, _PREVIOUS_NON_NULL)


def next_non_null(source: str) -> ScanFunction:
    """Get the first non-null value after the current row."""
    return ScanFunction(
        source,
        _FIRST_OF_BLOCK,
        _NEXT_NON_NULL,
        f"coalesce({_NEXT_NON_NULL}, {_FIRST_VALUE})",
    )


def next_order_value(order: str) -> ScanFunction:
    """Get the next row's ``order`` value. Unlike `next_non_null`, this does not skip nulls."""
    is_last = "lead(true) OVER ({window}) IS NULL"
    next_value_sql = (
        f"if({is_last}, {_FIRST_VALUE}, " + "lead({value}) OVER ({window}))"
    )
    return ScanFunction(order, "min({value})", _NEXT_NON_NULL, next_value_sql)


def partition_aggregate(aggregate: str, source: str) -> ScanFunction:
    """Compute the ``sum``, ``min`` or ``max`` over all rows of the key."""
    aggregate_sql = aggregate + "({value}) "
    return ScanFunction(
        source, aggregate_sql, aggregate_sql + _UNBOUNDED_FRAME, _FIRST_VALUE
    )


def week_of(df: DataFrame, time_col: str) -> Column:
    """Return the week index of a timestamp_ntz or minute index column (the default block)."""
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, TimestampNTZType):
        return to_period_index(to_minute_index(time_col), WEEK)
    if isinstance(data_type, IntegralType):
        return to_period_index(time_col, WEEK)
    raise TypeError(
        f"{time_col} must be timestamp_ntz or a minute number, not {data_type.simpleString()}"
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    outputs: Mapping[str, ScanFunction],
    block: Column | None = None,
) -> DataFrame:
    """Add or replace the columns named in ``outputs``, computed per key in ascending ``order``.

    Null keys are grouped together and null ``order`` values sort first. ``block`` must be
    non-decreasing in ``order``; it defaults to the week of ``order``.

    ``df`` is read twice. That is cheap if it is an aggregate whose measures are all scanned,
    because Spark then reuses its shuffle. Checkpoint any other expensive input first.
    """
    data_rows = df.withColumns(
        {
            "_block": week_of(df, order) if block is None else block,
            "_is_data": lit(True),
            **{
                name: col(func.source)
                for name, func in outputs.items()
                if name != func.source
            },
        }
    )
    quoted_keys = [quoted(key) for key in keys]
    partition_clause = "PARTITION BY " + ", ".join(quoted_keys)
    block_window = f"{partition_clause} ORDER BY _block"
    row_window = f"{partition_clause}, _block ORDER BY _is_data, {quoted(order)}"

    def render_sql(template: str, name: str, window: str = "") -> str:
        quoted_name = quoted(name)
        return f"{template.format(value=quoted_name, order=quoted(order), window=window)} AS {quoted_name}"

    header_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(*(expr(render_sql(func.summary, name)) for name, func in outputs.items()))
        .selectExpr(
            *quoted_keys,
            "_block",
            "false AS _is_data",
            *(
                render_sql(func.across_blocks, name, block_window)
                for name, func in outputs.items()
            ),
        )
    )
    select_exprs = [
        (
            render_sql(outputs[name].within_block, name, row_window)
            if name in outputs
            else quoted(name)
        )
        for name in data_rows.columns
    ]
    return (
        data_rows.unionByName(header_rows, allowMissingColumns=True)
        .selectExpr(*select_exprs)
        .filter("_is_data")
        .drop("_block", "_is_data")
    )

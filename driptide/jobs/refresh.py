"""Derived tables that are refreshed incrementally by week instead of being fully rebuilt.

A week's segments depend on its own rate changes, its opening rates, and the time of the series'
next change. Two state tables are therefore stored alongside the derived ones: a change log, and a
summary with one row per series and week. An increment rewrites only the weeks in which any of these
inputs differ. For a typical row that is one week, regardless of the length of its series.

A row that starts and ends in the same week produces one log entry; any other produces two. An entry
is shuffled once when written to the log, and once each time its week's segments are computed.
Rates and amounts are written by the tasks that compute them.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from driptide.functions.columns import apply_expr_template, quoted
from driptide.jobs.build import TOTAL_COLUMNS
from driptide.operators.joins import flag_candidates, lookup_join, union_by_name
from driptide.operators.measures import total_rate
from driptide.operators.scan import week_of
from driptide.operators.timeline import interval_deltas, pivot_deltas
from driptide.plans.derived import amounts_from_rates, prepare_usable_rows
from driptide.sources.revised import VersionedTable
from driptide.sources.schemas import EVENT_COLUMNS
from driptide.spec import DEFAULT_SPEC, IntakeSpec
from driptide.workspace import stage_to_parquet, temporary_scratch

# Differences in an opening rate below this threshold are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-9
_TIMESTAMP_TYPE = "timestamp_ntz"
# Changes are counted by value rather than summed, so that a retraction cancels one exactly.
_CHANGE_COLUMNS = {
    "charttime": _TIMESTAMP_TYPE,
    "category": "string",
    "rateuom": "string",
    "rate": "double",
}
# The log is sorted and compresses well, so it uses fewer bytes per task than other files.
_LOG_BYTES_PER_TASK = 2 << 20


class IncrementalTables:
    """Maintains ``rates`` and ``amounts`` in ``folder`` so they always match a full rebuild."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: IntakeSpec = DEFAULT_SPEC
    ):
        self.spec = spec
        week_schema = {
            **{name: EVENT_COLUMNS[name] for name in spec.keys},
            "week": "bigint",
        }
        self._week = list(week_schema)
        self._openings = {c: f"opening_{c}" for c in spec.categories}
        self._instant = [*week_schema, "charttime"]
        category_schema = dict.fromkeys(spec.categories, "double")
        segment_schema = {
            **week_schema,
            "starttime": _TIMESTAMP_TYPE,
            "endtime": _TIMESTAMP_TYPE,
            **category_schema,
        }
        opening_schema = dict.fromkeys(self._openings.values(), "double")
        summary_schema = {
            **week_schema,
            "first_time": _TIMESTAMP_TYPE,
            "next_time": _TIMESTAMP_TYPE,
            **category_schema,
            **opening_schema,
        }

        def make_table(name: str, columns: dict[str, str], **layout) -> VersionedTable:
            return VersionedTable(
                spark, f"{folder}/{name}", columns, bucket_by=spec.keys, **layout
            )

        month_expr = "week * 3 DIV 13"
        log_schema = {
            **week_schema,
            **_CHANGE_COLUMNS,
            "until": _TIMESTAMP_TYPE,
            "copies": "bigint",
        }
        self._log = make_table(
            "rate_changes", log_schema, month=month_expr, sort_by=self._instant
        )
        self._weeks = make_table("weeks", summary_schema, keys=self._week)
        layout = {
            "keys": self._week,
            "month": month_expr,
            "hidden": ["week"],
            "prearranged": True,
        }
        self.rates, self.amounts = (
            make_table(name, {**segment_schema, total_col: "double"}, **layout)
            for name, total_col in TOTAL_COLUMNS.items()
        )
        self.tables = (self.rates, self.amounts, self._log, self._weeks)

    def build(self, events: DataFrame) -> None:
        """Build all tables from scratch."""
        label = f"build-{uuid4().hex}"
        self._log.rewrite(self._entries(events), label)
        change_log = self._log.read()
        weekly_sums = self._week_sums(
            _expand_log_entries(change_log), may_cancel=lit(False)
        )
        self._weeks.rewrite(self._with_context(weekly_sums), label)
        self.rates.rewrite(
            self._segments(change_log, self._weeks.read(), may_cancel=False), label
        )
        self.amounts.rewrite(
            amounts_from_rates(self.rates.written_by(label), self.spec), label
        )

    def refresh(
        self, added: DataFrame, label: str, removed: DataFrame | None = None
    ) -> None:
        """Apply an increment: intake rows that were ``added`` to the input or ``removed`` from it.

        ``label`` is the increment's idempotency key: an accidental replay or a retry after a
        failure is applied only once. Each increment must complete before the next one starts.
        """
        if self.amounts.has(label):
            return
        self._log.append(self._entries(added, removed), label)
        with temporary_scratch(added.sparkSession):
            # Materialize these weeks, or each step that uses them would rescan the whole increment.
            affected_weeks = stage_to_parquet(
                self._log.written_by(label).select(*self._week).distinct()
            )
            self._weeks.upsert(
                self._changed_weeks(self._log.read_around(label), affected_weeks), label
            )
        weeks = self._weeks.written_by(label)
        change_log = self._log_covering(self._log.read(touching=weeks), weeks)
        self.rates.replace(weeks, self._segments(change_log, weeks), label)
        amounts = amounts_from_rates(self.rates.written_by(label), self.spec)
        self.amounts.replace(weeks, amounts, label)

    def touched_by(self, label: str) -> DataFrame:
        """Return the keys of the series that had usable rows in the given increment."""
        return self._weeks.written_by(label).select(*self.spec.keys).distinct()

    def _entries(self, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Build log entries. A non-null ``until`` also encodes the opposite delta at that time."""
        events = added.select(*EVENT_COLUMNS, lit(1).alias("copies"))
        if removed is not None:
            events = events.union(removed.select(*EVENT_COLUMNS, lit(-1)))
        events = prepare_usable_rows(events, self.spec)
        week_cols = {
            "start_week": week_of(events, "starttime"),
            "end_week": week_of(events, "endtime"),
        }
        return (
            events.withColumns(week_cols)
            .withColumn("until", expr("if(start_week = end_week, endtime, NULL)"))
            .transform(interval_deltas, "starttime", "endtime", "rate")
            .filter("edge = 1 OR until IS NULL")
            .withColumn("week", expr("if(edge = 1, start_week, end_week)"))
        )

    def _log_covering(self, change_log: DataFrame, weeks: DataFrame) -> DataFrame:
        """Filter ``change_log`` to ``weeks`` without a shuffle. A few other weeks may remain."""
        change_log = flag_candidates(change_log, weeks, self._week, "is_wanted")
        return change_log.filter("is_wanted AND copies != 0").drop("is_wanted")

    def _week_sums(self, deltas: DataFrame, may_cancel: Column) -> DataFrame:
        """Compute ``first_time`` and the net change per category for weeks with remaining changes.

        Only changes flagged by ``may_cancel`` are counted by value. The rest are summed directly.
        """
        value_cols = [
            when(may_cancel, col(name)).alias(f"own_{name}") for name in _CHANGE_COLUMNS
        ]
        net_deltas = (
            deltas.groupBy(*self._week, "category", *value_cols)
            .agg(
                F.sum("copies").alias("copies"),
                expr("sum(rate * copies) AS change"),
                F.min("charttime").alias("charttime"),
            )
            .filter("copies != 0")
            .withColumn("change", expr("coalesce(own_rate * copies, change)"))
        )
        first_time = F.min("charttime").alias("first_time")
        return pivot_deltas(
            net_deltas,
            self._week,
            "category",
            self.spec.categories,
            "change",
            first_time,
        )

    def _fresh_sums(
        self, change_log: DataFrame, affected_weeks: DataFrame
    ) -> DataFrame:
        """Recompute `_week_sums` for ``affected_weeks``. A few other weeks may be included."""
        change_log = _expand_log_entries(self._log_covering(change_log, affected_weeks))
        change_log = flag_candidates(
            change_log, change_log.filter("copies < 0"), self._instant, "may_cancel"
        )
        return self._week_sums(change_log, col("may_cancel"))

    def _with_context(self, weeks: DataFrame) -> DataFrame:
        """Add each week's opening rates and ``next_time``. Expects one row per series and week."""
        series_window = (
            f"PARTITION BY {', '.join(map(quoted, self.spec.keys))} ORDER BY week"
        )
        preceding_window = (
            f"{series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        opening_cols = {
            opening_col: expr(
                f"coalesce(sum({quoted(category)}) OVER ({preceding_window}), 0)"
            )
            for category, opening_col in self._openings.items()
        }
        next_time = expr(f"lead(first_time) IGNORE NULLS OVER ({series_window})")
        return weeks.withColumns({**opening_cols, "next_time": next_time})

    def _changed_weeks(
        self, change_log: DataFrame, affected_weeks: DataFrame
    ) -> DataFrame:
        """Return updated summaries for ``affected_weeks`` and any weeks whose context changed."""
        aggregate_cols = ["first_time", *self.spec.categories]
        context_cols = ["next_time", *self._openings.values()]
        affected_series = affected_weeks.select(*self.spec.keys).distinct()
        existing_weeks = self._weeks.read(touching=affected_weeks)
        existing_weeks = lookup_join(
            existing_weeks,
            affected_series,
            self.spec.keys,
            "semi",
            null_safe=True,
            count_first=True,
        )
        weeks = (
            union_by_name(
                existing_weeks.select(
                    *self._week, struct(*aggregate_cols, *context_cols).alias("old")
                ),
                self._fresh_sums(change_log, affected_weeks).select(
                    *self._week, struct(*aggregate_cols).alias("new")
                ),
                affected_weeks.withColumn("is_touched", lit(True)),
            )
            .groupBy(*self._week)
            .agg(*apply_expr_template("max({0})", ["old", "new", "is_touched"]))
            .filter("is_touched OR old IS NOT NULL")
            .select(
                "*",
                *apply_expr_template(
                    "if(is_touched, new.{0}, old.{0})", aggregate_cols
                ),
            )
        )
        rates_match = " AND ".join(
            f"({name} = old.{name} OR abs({name} - old.{name}) < {_ROUNDING_TOLERANCE})"
            for name in map(quoted, self._openings.values())
        )
        is_unchanged = (
            f"is_touched IS NULL AND next_time <=> old.next_time AND {rates_match}"
        )
        return self._with_context(weeks).filter(f"NOT ({is_unchanged})")

    def _headers(self, weeks: DataFrame) -> DataFrame:
        """Build header rows in the change schema: each week's opening rates at ``next_time``."""
        opening_cols = [
            col(quoted(opening_col)).alias(name)
            for name, opening_col in self._openings.items()
        ]
        return (
            weeks.select(
                *self._week, col("next_time").alias("charttime"), *opening_cols
            )
            .unpivot(self._instant, None, "category", "rate")
            .filter((col("rate") != 0) | (col("category") == self.spec.categories[0]))
            .selectExpr("*", "1L AS copies", "false AS is_change")
        )

    def _segments(
        self, change_log: DataFrame, weeks: DataFrame, may_cancel: bool = True
    ) -> DataFrame:
        """Compute rate segments as a running sum over each week's header row and sorted changes.

        If ``may_cancel`` is set, changes are first counted by value to net out retractions.
        """
        log_with_headers = union_by_name(
            change_log.withColumn("is_change", lit(True)), self._headers(weeks)
        )
        partition_cols = ["partition", *self._week]
        categories = self.spec.categories
        deltas = _expand_log_entries(
            self.rates.arrange(log_with_headers, self._week, _LOG_BYTES_PER_TASK)
        )
        if may_cancel:
            grouped_deltas = deltas.groupBy(
                *partition_cols, "is_change", *_CHANGE_COLUMNS
            )
            deltas = grouped_deltas.agg(F.sum("copies").alias("copies")).filter(
                "copies != 0"
            )
        deltas = deltas.withColumn("change", expr("rate * copies"))
        group_cols = [*partition_cols, "is_change", "charttime", "rateuom"]
        over = f"OVER (PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY is_change, charttime)"
        return (
            pivot_deltas(deltas, group_cols, "category", categories, "change")
            .selectExpr(
                *map(quoted, partition_cols),
                "charttime AS starttime",
                f"if(lead(true) {over}, lead(charttime) {over}, first(charttime) {over}) endtime",
                *(
                    f"coalesce(sum({name}) {over}, 0) AS {name}"
                    for name in map(quoted, categories)
                ),
                f"is_change AND NOT first(is_change) {over} AS follows_header",
            )
            .filter("follows_header")
            .transform(total_rate, categories)
        )


def _expand_log_entries(entries: DataFrame) -> DataFrame:
    """Expand each log entry into its one or two signed deltas."""
    deltas = interval_deltas(entries, "charttime", "until", "rate")
    return deltas.filter("edge = 1 OR charttime IS NOT NULL").drop("edge")

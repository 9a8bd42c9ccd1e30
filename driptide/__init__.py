"""Fluid rate timelines and intake analytics for intensive-care records, on Spark."""

from driptide.jobs.build import build_derived_tables, resume_derived_build
from driptide.plans.derived import fluid_amounts, fluid_rates
from driptide.sources.catalog import preview_table, write_table
from driptide.sources.tables import read_events
from driptide.spec import IntakeSpec

__all__ = [
    "IntakeSpec",
    "build_derived_tables",
    "fluid_amounts",
    "fluid_rates",
    "preview_table",
    "read_events",
    "resume_derived_build",
    "write_table",
]

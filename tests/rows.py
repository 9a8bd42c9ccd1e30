"""Builders for small input tables. All test records built with them are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from driptide.sources.schemas import TABLES, to_ddl

DRIPS = "01-Drips"
CRYSTALLOIDS = "02-Fluids (Crystalloids)"
IV_BOLUS = "03-IV Fluid Bolus"
ORAL = "14-Oral/Gastric Intake"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<ingredient:string,per_ml:double>>": pa.list_(
        pa.struct({"ingredient": pa.string(), "per_ml": pa.float64()})
    ),
}


def at(clock: str, day: int = 1) -> datetime:
    """Return a naive datetime for the given time and day of 2024. Day 1 is a Monday."""
    return datetime.fromisoformat(f"2024-01-01 {clock}") + timedelta(days=day - 1)


def infusion(start="08:00", end="09:00", rate=10.0, **others) -> dict:
    """Build an intake row for stay 100, defaulting to a 10 ml infusion over one hour."""
    return {
        "subject_id": 1,
        "hadm_id": 10,
        "stay_id": 100,
        "starttime": at(start) if isinstance(start, str) else start,
        "endtime": at(end) if isinstance(end, str) else end,
        "itemid": 1,
        "amount": 10.0,
        "amountuom": "ml",
        "rate": rate,
        "rateuom": "mL/hour",
        "ordercategoryname": DRIPS,
        "ordercategorydescription": "Continuous",
        **others,
    }


def bolus(start, amount, **others) -> dict:
    """Build an intravenous bolus row for stay 100."""
    bolus_fields = {
        "ordercategoryname": IV_BOLUS,
        "ordercategorydescription": "Bolus",
        "rateuom": None,
    }
    return infusion(start, start, None, amount=amount) | bolus_fields | others


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the full schema of ``table_name``, filling missing fields with null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "inputevents"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])

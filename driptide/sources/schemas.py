"""Input table schemas. Timestamps are wall-clock times without a time zone."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

_SERIES_COLUMNS = {"subject_id": "bigint", "hadm_id": "bigint", "stay_id": "bigint"}
_CHARTED_COLUMNS = {
    **_SERIES_COLUMNS,
    "charttime": "timestamp_ntz",
    "storetime": "timestamp_ntz",
    "itemid": "bigint",
}

# Schema of an administration event. The rate and amount tables need only these columns.
EVENT_COLUMNS = {
    **_SERIES_COLUMNS,
    "starttime": "timestamp_ntz",
    "endtime": "timestamp_ntz",
    "itemid": "bigint",
    "amount": "double",
    "amountuom": "string",
    "rate": "double",
    "rateuom": "string",
    "ordercategoryname": "string",
    "ordercategorydescription": "string",
}

TABLES: Mapping[str, Columns] = {
    "inputevents": {
        **EVENT_COLUMNS,
        "orderid": "bigint",
        "prev_orderid": "bigint",
        "storetime": "timestamp_ntz",
        "patientweight": "double",
    },
    "input_corrections": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        "orderid": "bigint",
        **EVENT_COLUMNS,
    },
    "input_export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "outputevents": {**_CHARTED_COLUMNS, "volume": "double", "volumeuom": "string"},
    "chartevents": {**_CHARTED_COLUMNS, "valuenum": "double", "valueuom": "string"},
    "icustays": {
        **_SERIES_COLUMNS,
        "first_careunit": "string",
        "intime": "timestamp_ntz",
        "outtime": "timestamp_ntz",
        "weight_kg": "double",
    },
    "transfers": {
        "transfer_id": "bigint",
        "stay_id": "bigint",
        "careunit": "string",
        "intime": "timestamp_ntz",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "admission_type": "string",
        "hospital_expire_flag": "int",
    },
    "patients": {"subject_id": "bigint", "gender": "string", "age_years": "int"},
    "d_items": {
        "itemid": "bigint",
        "item_label": "string",
        "linksto": "string",
        "item_group": "string",
        "unitname": "string",
        "max_rate": "double",
        "ingredients": "array<struct<ingredient:string,per_ml:double>>",
    },
}


# Columns required by only some analyses. The rest can run on an intake table without them.
OPTIONAL_COLUMNS = {"inputevents": TABLES["inputevents"].keys() - EVENT_COLUMNS.keys()}

# For each declared type, the source types that can be upcast to it losslessly.
_SAFE_UPCAST_SOURCES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Validate ``df`` against ``columns``, upcasting to the declared types where lossless.

    Raises a `SchemaError` listing every column that is missing or has an incompatible type.
    """
    actual_types = dict(df.dtypes)
    mismatched = {
        name: dtype
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    }
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in mismatched.items()
        if actual_types.get(name) not in _SAFE_UPCAST_SOURCES.get(dtype, ())
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    upcasts = {name: df[name].cast(dtype) for name, dtype in mismatched.items()}
    return df.withColumns(upcasts) if upcasts else df

"""Column names and types of the hourly ICU tables.

Each row represents one patient-hour. ``row_id`` identifies the row, ``paciente`` the patient and
``iculos`` the hour since admission. A patient's *series* is their rows ordered by hour, then row ID.
"""

from collections.abc import Mapping, Sequence

# Sentinel that hospital feeds use for missing values.
SENTINEL = -9999

# Vital signs and lab results, in table column order.
VITALS = ("hr", "o2sat", "temp_c", "sbp", "map_bp", "dbp", "resp")
LABS = (
    "ph",
    "paco2",
    "ast",
    "bun",
    "alkalinephos",
    "chloride",
    "creatinine",
    "lactate",
    "magnesium",
    "potassium",
    "bilirubin_total",
    "ptt",
    "wbc",
    "fibrinogen",
    "platelets",
)
MEASURES = VITALS + LABS

ROW_KEYS = ("row_id", "paciente", "iculos")
SERIES_ORDER = ("iculos", "row_id")
LABEL = "sepsislabel"
PATIENT_ATTRIBUTES = ("age", "gender", LABEL)

# Columns in which null, NaN and the sentinel all mean "missing".
OPTIONAL_COLUMNS = ("icu_day", *MEASURES, *PATIENT_ATTRIBUTES)


def get_feature_columns(vitals: Sequence[str], labs: Sequence[str]) -> tuple[str, ...]:
    """Return the model's feature columns for a table with the given vitals and labs."""
    return (
        *labs,
        *vitals,
        "age",
        "iculos",
        "gender",
        "qsofa_score_partial",
        "sirs_score",
    )


# The 27 default feature columns.
FEATURES = get_feature_columns(VITALS, LABS)

# Schema of one hourly observation, matching the columns of hospital CSV exports.
OBSERVATION_TYPES = {
    "paciente": "bigint",
    "iculos": "int",
    "icu_day": "int",
    **dict.fromkeys(MEASURES, "double"),
    "age": "double",
    "gender": "int",
    LABEL: "int",
}
OBSERVATION_COLUMNS = ("row_id", *OBSERVATION_TYPES)

HOUR_TYPES = {
    "row_id": "bigint",
    **OBSERVATION_TYPES,
    "hospital_id": "bigint",
    "charted_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
UPDATE_TYPES = {"update_id": "bigint", "withdrawn": "boolean", **HOUR_TYPES}
DELIVERY_TYPES = {
    "file_id": "bigint",
    "hospital_id": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
    "csv_text": "string",
}
PREDICTION_TYPES = {
    "run_id": "bigint",
    "row_id": "bigint",
    "paciente": "bigint",
    "iculos": "int",
    "true_label": "int",
    "prediction": "int",
    "score": "double",
    "scored_at": "timestamp_ntz",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )

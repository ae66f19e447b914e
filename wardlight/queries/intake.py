"""CSV ingestion and observation validation queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.intake import IngestionTables, validate
from wardlight.queries.shared_sql import (
    ALL_MEASURES,
    OBSERVATION_SELECT_LIST,
    HOURS,
    each,
)
from wardlight.runtime import create_scratch_dir
from wardlight.schema import OBSERVATION_COLUMNS, OBSERVATION_TYPES
from wardlight.sources import deliveries
from wardlight.sources.store import Table
from wardlight.sources.tables import read_hours, read_table

_LINES_CTE = r"""
    lines AS (
        SELECT file_id, hospital_id, unnest(parts) AS raw_line, generate_subscripts(parts, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM export_files)
    ), split AS (
        SELECT *, [
            trim(if(trim(f) LIKE '"%"', replace(trim(f)[2:-2], '""', '"'), f), ' ')
            FOR f IN regexp_extract_all(
                if(line_no = 1, ltrim(raw_line, chr(65279)), raw_line) || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1
            )
        ] AS fields
        FROM lines WHERE raw_line != ''
    ), headers AS (SELECT file_id, fields AS names FROM split WHERE line_no = 1)
"""
_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_FIELD = "fields[list_position([lower(n) FOR n IN names], '{c}')]"
_IS_NULL_MARKER = f"""
    {{c}} IN ('', 'NA', 'NaN') OR (regexp_full_match({{c}}, {_DECIMAL_PATTERN}) AND try_cast({{c}} AS DOUBLE) = -9999)
"""
_IS_INVALID = " OR ".join(
    f"NOT regexp_full_match({c}, {_DECIMAL_PATTERN if dtype == 'double' else _INTEGER_PATTERN})"
    f" OR ({c} IS NOT NULL AND NOT coalesce(isfinite(try_cast({c} AS {dtype})::DOUBLE), false))"
    for c, dtype in OBSERVATION_TYPES.items()
)

JUDGED_LINES_SQL = f"""(
    WITH {_LINES_CTE}, texts AS (
        SELECT *, {each(_FIELD + " AS {c}", OBSERVATION_TYPES)} FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1
    ), present AS (SELECT * REPLACE ({each(f"if({_IS_NULL_MARKER}, NULL, {{c}}) AS {{c}}", OBSERVATION_TYPES)}) FROM texts)
    SELECT *, CASE WHEN len(fields) != coalesce(len(names), 1) THEN 'field_count' WHEN {_IS_INVALID} THEN 'bad_number'
                   WHEN paciente IS NULL OR iculos IS NULL THEN 'no_key' END AS reason
    FROM present
)"""

# Valid lines cast to the observation schema, plus two extra columns that are not part of it.
EXPORTED_HOURS_SQL = f"""(
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS row_id, file_id, line_no,
           {", ".join(f"try_cast({c} AS {dtype}) AS {c}" for c, dtype in OBSERVATION_TYPES.items())},
           nullif(if(regexp_full_match(etco2, {_DECIMAL_PATTERN}), try_cast(etco2 AS DOUBLE), NULL), -9999) AS etco2,
           if({_IS_NULL_MARKER.format(c="remark")}, NULL, remark) AS remark
    FROM (SELECT *, {each(_FIELD + " AS {c}", ["etco2", "remark"])} FROM {JUDGED_LINES_SQL} WHERE reason IS NULL)
)"""

SENTINEL_TO_NULL_SQL = f"SELECT {OBSERVATION_SELECT_LIST} FROM {HOURS}"


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation columns with NaN and sentinel values normalized to null."""
    return read_hours(spark, data_dir).select(*OBSERVATION_COLUMNS)


INGEST_CSV_EXPORTS_SQL = f"""
    SELECT file_id, line_no, {", ".join(f"try_cast({c} AS {dtype}) AS {c}" for c, dtype in OBSERVATION_TYPES.items())}
    FROM {JUDGED_LINES_SQL} WHERE reason IS NULL
"""


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV exports, quarantine invalid lines, and return the stored, typed observations."""
    tables = IngestionTables(spark, create_scratch_dir(spark, "deliveries"))
    tables.load(read_table(spark, data_dir, "export_files"))
    return tables.observations.read()


CSV_QUARANTINE_SQL = f"""
    SELECT file_id, line_no, hospital_id, reason, raw_line FROM {JUDGED_LINES_SQL} WHERE reason NOT NULL
"""


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected CSV lines and their rejection reasons to a quarantine table and return its contents."""
    quarantine = Table(spark, create_scratch_dir(spark, "quarantine"))
    quarantine.replace(
        deliveries.rejected(
            deliveries.parse_lines(read_table(spark, data_dir, "export_files"))
        )
    )
    return quarantine.read()


CSV_SCHEMA_INFERENCE_SQL = f"""
    WITH {_LINES_CTE}, cells AS (
        SELECT file_id, unnest(fields) AS v, generate_subscripts(fields, 1)::INT AS column_no
        FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(names)
    ), named AS (
        SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no FROM headers
    )
    SELECT file_id, column_no, column_name, count(v) AS n_values,
           CASE WHEN count(v) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(v, {_INTEGER_PATTERN}) AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, {_DECIMAL_PATTERN})) THEN 'double' ELSE 'string' END AS inferred_type
    FROM named LEFT JOIN (FROM cells WHERE v NOT IN ('', 'NA', 'NaN')) USING (file_id, column_no) GROUP BY ALL
"""


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its values to detect schema drift before loading."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "export_files"))


VALIDATE_OBSERVATIONS_SQL = f"""
    WITH judged AS (
        SELECT paciente, coalesce(sepsislabel NOT IN (0, 1), true) AS bad_label,
               coalesce(gender NOT IN (0, 1), true) AS bad_gender, age IS NULL AS no_age,
               icu_day IS DISTINCT FROM floor((iculos - 1) / 24) + 1 AS bad_day,
               coalesce({ALL_MEASURES}) IS NULL AS no_measures,
               row_id > min(row_id) OVER (PARTITION BY paciente, iculos) AS repeated_hour,
               coalesce(hospital_id NOT IN (SELECT hospital_id FROM hospitals), true) AS unknown_hospital
        FROM {HOURS}
    ), summed AS (
        SELECT *, bad_label OR bad_gender OR no_age OR bad_day OR no_measures OR repeated_hour
               OR unknown_hospital AS "any"
        FROM judged
    )
    SELECT rule_name, count(*) FILTER (fails) AS failed_rows, count(DISTINCT paciente) FILTER (fails) AS failed_patients
    FROM (UNPIVOT summed ON COLUMNS(* EXCLUDE (paciente)) INTO NAME rule_name VALUE fails) GROUP BY rule_name
"""


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split observations into clean and quarantine tables and return violation counts per rule."""
    hours_df = read_table(spark, data_dir, "icu_hours")
    hospitals_df = read_table(spark, data_dir, "hospitals")
    return validate(hours_df, hospitals_df, create_scratch_dir(spark, "validation"))

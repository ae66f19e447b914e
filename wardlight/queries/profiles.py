"""Data profiling queries for observations before imputation."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import quality, series
from wardlight.operators.imputation import means
from wardlight.operators.reshape import with_measure_names, unpivot_measures
from wardlight.queries.shared_sql import (
    HOURS,
    MEASURE_KIND,
    SERIES_WINDOW_SPEC,
    each,
    is_nan,
    unpivot_sql,
)
from wardlight.schema import ROW_KEYS, VITALS
from wardlight.sources.tables import read_hours, read_table

_NUMBERED_CELLS = unpivot_sql(
    f"(SELECT *, row_number() OVER ({SERIES_WINDOW_SPEC}) AS nth, count(*) OVER (PARTITION BY paciente) AS n FROM {HOURS})",
    "paciente, nth, n",
)

SERIES_INTEGRITY_SQL = """
    SELECT paciente, count(*) AS n_rows, count(DISTINCT iculos) AS n_hours, min(iculos) AS first_hour,
           max(iculos) AS last_hour, n_rows - n_hours AS repeated_rows,
           last_hour - first_hour + 1 - n_hours AS absent_hours, count(*) FILTER (iculos < latest) AS late_rows,
           repeated_rows = 0 AND absent_hours = 0 AND late_rows = 0 AS is_regular
    FROM (SELECT *, max(iculos) OVER (PARTITION BY paciente ORDER BY row_id) AS latest FROM icu_hours) GROUP BY paciente
"""


def series_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each patient's rows are consecutive hours in arrival order, as the imputers assume."""
    return quality.series_integrity(read_table(spark, data_dir, "icu_hours"))


MISSINGNESS_PROFILE_SQL = f"""
    SELECT measure, {MEASURE_KIND} AS measure_kind, count(*) FILTER (v IS NULL) AS n_null,
           count(*) FILTER ({is_nan("v")}) AS n_nan, count(*) FILTER (v = -9999) AS n_sentinel,
           count(seen) AS n_observed, avg(seen) AS mean_value, min(seen) AS min_value, max(seen) AS max_value,
           count(DISTINCT paciente) - count(DISTINCT paciente) FILTER (seen IS NOT NULL) AS patients_without
    FROM (SELECT *, if({is_nan("v")} OR v = -9999, NULL, v) AS seen FROM {unpivot_sql("icu_hours", "paciente")})
    GROUP BY measure
"""


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, NaN and sentinel counts for each measure, along with its mean and range."""
    return quality.missingness_profile(read_table(spark, data_dir, "icu_hours"))


COLUMN_MEANS_SQL = f"SELECT {each('avg({c}) AS {c}')} FROM {HOURS}"


def compute_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the mean of each measure's observed values."""
    return means.column_means(read_hours(spark, data_dir))


ALL_NULL_PROFILE_SQL = f"""
    SELECT paciente, measure, {MEASURE_KIND} AS measure_kind, count(*) AS n_rows,
           sum(count(v)) OVER (PARTITION BY paciente, measure_kind) = 0 AS kind_absent
    FROM {unpivot_sql(HOURS, "paciente")} GROUP BY paciente, measure QUALIFY count(v) = 0
"""


def profile_all_null_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's all-null measures, which cannot be imputed from that patient's own data."""
    return quality.never_observed(read_hours(spark, data_dir))


OBSERVED_VALUES_SQL = f"""
    SELECT row_id, measure, paciente, iculos, v AS reading
    FROM {unpivot_sql(HOURS, "row_id, paciente, iculos")} WHERE v IS NOT NULL
"""


def get_observed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot observations to one row per non-null measurement."""
    observed_df = with_measure_names(
        unpivot_measures(read_hours(spark, data_dir), ROW_KEYS)
    )
    return observed_df.select("row_id", "measure", "paciente", "iculos", "reading")


GAP_LENGTHS_SQL = f"""
    WITH missing AS (
        SELECT *, nth - row_number() OVER (PARTITION BY paciente, measure ORDER BY nth) AS gap
        FROM {_NUMBERED_CELLS} WHERE v IS NULL
    ), runs AS (
        SELECT paciente, measure, count(*) AS gap_rows,
               CASE WHEN count(*) = max(n) THEN 'whole' WHEN min(nth) = 1 THEN 'leading'
                    WHEN max(nth) = max(n) THEN 'trailing' ELSE 'inner' END AS gap_kind
        FROM missing GROUP BY paciente, measure, gap
    )
    SELECT measure, gap_kind, gap_rows, count(*) AS gaps, count(DISTINCT paciente) AS patients FROM runs GROUP BY ALL
"""


def gap_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of gap lengths per measure, used to evaluate the forward/backward fill limit."""
    return series.gap_lengths(read_hours(spark, data_dir))


FILL_SOURCE_COUNTS_SQL = f"""
    WITH around AS (
        SELECT *, measure IN {VITALS} AS vital, count(v) OVER (PARTITION BY measure) AS anywhere,
               nth - max(if(v IS NULL, NULL, nth)) OVER (PARTITION BY paciente, measure ORDER BY nth) AS behind,
               min(if(v IS NULL, NULL, nth)) OVER (PARTITION BY paciente, measure ORDER BY nth DESC) - nth AS ahead
        FROM {_NUMBERED_CELLS}
    ), staged AS (
        SELECT measure, CASE WHEN v IS NOT NULL THEN 1 WHEN vital AND behind + ahead IS NOT NULL THEN 2
                             WHEN behind <= if(vital, n, 12) THEN 3 WHEN ahead <= if(vital, n, 12) THEN 4
                             WHEN anywhere > 0 THEN 5 ELSE 6 END AS stage
        FROM around
    )
    SELECT measure, count(*) FILTER (stage = 1) AS n_observed, count(*) FILTER (stage = 2) AS n_interpolated,
           count(*) FILTER (stage = 3) AS n_forward, count(*) FILTER (stage = 4) AS n_backward,
           count(*) FILTER (stage = 5) AS n_table_mean, count(*) FILTER (stage = 6) AS n_unfilled
    FROM staged GROUP BY measure
"""


def count_imputation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values supplied by each stage of the mean imputation strategy, per measure."""
    return series.fill_sources(read_hours(spark, data_dir))

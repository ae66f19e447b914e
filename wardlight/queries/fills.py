"""Individual imputation steps used to build the imputation strategies."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import series
from wardlight.operators.imputation import knn
from wardlight.operators.imputation.means import fill_means, impute_patient_day
from wardlight.operators.splits import with_held_out
from wardlight.queries.shared_sql import (
    IS_HOLDOUT,
    HOURS,
    OVER_12_PRECEDING,
    OVER_12_FOLLOWING,
    OVER_PRECEDING,
    impute_patient_day_sql,
    each,
    impute_knn_sql,
    nearest_donors_sql,
    impute_series_sql,
)
from wardlight.schema import LABEL, LABS, MEASURES, ROW_KEYS, VITALS
from wardlight.sources.tables import read_hours, read_table

_KEYS = ", ".join(ROW_KEYS)
_KEYS_AND_VITALS = ", ".join(ROW_KEYS + VITALS)
_KEYS_AND_LABS = ", ".join(ROW_KEYS + LABS)

HOURLY_GRID_SQL = f"""
    WITH grid AS (
        SELECT paciente, unnest(generate_series(min(iculos), max(iculos)))::INT AS iculos
        FROM icu_hours GROUP BY paciente
    )
    SELECT paciente, iculos, count(row_id) AS source_rows,
           {each("arg_max({c}, row_id) FILTER ({c} IS NOT NULL) AS {c}", (*MEASURES, LABEL))}
    FROM grid LEFT JOIN {HOURS} USING (paciente, iculos) GROUP BY paciente, iculos
"""


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to one row per hour, merging duplicate rows and inserting missing hours."""
    return series.hourly_grid(read_hours(spark, data_dir))


INTERPOLATE_LINEAR_SQL = f"SELECT {_KEYS_AND_VITALS} FROM {impute_series_sql(HOURS)}"


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate vitals within each patient's time series."""
    return series.interpolate(read_hours(spark, data_dir).select(*ROW_KEYS, *VITALS))


CARRY_LABS_SQL = f"SELECT {_KEYS_AND_LABS} FROM {impute_series_sql(HOURS)}"


def carry_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill labs by at most 12 rows."""
    return series.carry_observations(
        read_hours(spark, data_dir).select(*ROW_KEYS, *LABS)
    )


FORWARD_FILL_SQL = f"SELECT {_KEYS}, {each(f'last_value({{c}} IGNORE NULLS) {OVER_12_PRECEDING} AS {{c}}', LABS)} FROM {HOURS}"


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill labs by at most 12 rows."""
    return series.carry_observations(
        read_hours(spark, data_dir).select(*ROW_KEYS, *LABS), backward=0
    )


BACKWARD_FILL_SQL = f"SELECT {_KEYS}, {each(f'first_value({{c}} IGNORE NULLS) {OVER_12_FOLLOWING} AS {{c}}', LABS)} FROM {HOURS}"


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill labs by at most 12 rows."""
    return series.carry_observations(
        read_hours(spark, data_dir).select(*ROW_KEYS, *LABS), forward=0
    )


_HOURS_SINCE_OBSERVED = (
    f"iculos - max(if({{c}} IS NULL, NULL, iculos)) {OVER_PRECEDING}"
)

FORWARD_FILL_HOURS_SQL = f"""
    SELECT {_KEYS}, {each(f"if({_HOURS_SINCE_OBSERVED} <= 12, last_value({{c}} IGNORE NULLS) {OVER_PRECEDING}, NULL) AS {{c}}")} FROM {HOURS}
"""


def forward_fill_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill all measures using values at most 12 hours old."""
    return series.forward_fill_by_hours(
        read_hours(spark, data_dir).select(*ROW_KEYS, *MEASURES)
    )


FILL_GLOBAL_MEAN_SQL = (
    f"SELECT {_KEYS}, {each('coalesce({c}, avg({c}) OVER ()) AS {c}')} FROM {HOURS}"
)


def fill_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each column's global mean."""
    return fill_means(read_hours(spark, data_dir).select(*ROW_KEYS, *MEASURES))


FILL_TRAINING_MEANS_SQL = f"""
    SELECT {_KEYS}, held_out, {each("coalesce({c}, avg({c}) FILTER (NOT held_out) OVER ()) AS {c}")}
    FROM (SELECT *, {IS_HOLDOUT} AS held_out FROM {HOURS})
"""


def fill_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with means computed from training patients only, to avoid leaking holdout data."""
    hours_df = with_held_out(
        read_hours(spark, data_dir), read_table(spark, data_dir, "holdout_patients")
    )
    return fill_means(hours_df, learn_from=hours_df.filter("NOT held_out")).select(
        *ROW_KEYS, "held_out", *MEASURES
    )


NEIGHBOUR_MEAN_SQL = f"SELECT {_KEYS_AND_VITALS} FROM {impute_patient_day_sql(HOURS)}"


def neighbour_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute vitals from the two adjacent rows in the same patient-day, falling back to zero."""
    return impute_patient_day(read_hours(spark, data_dir), labs=()).select(
        *ROW_KEYS, *VITALS
    )


DAY_MEAN_SQL = f"SELECT {_KEYS_AND_LABS} FROM {impute_patient_day_sql(HOURS)}"


def day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute labs with the patient-day mean, falling back to zero."""
    return impute_patient_day(read_hours(spark, data_dir), vitals=()).select(
        *ROW_KEYS, *LABS
    )


KNN_DONORS_SQL = f"SELECT * FROM {nearest_donors_sql(HOURS)}"


def get_knn_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KNN donor rows and their distances for each missing value."""
    return knn.knn_donors(read_hours(spark, data_dir))


KNN_UNIFORM_SQL = f"SELECT {_KEYS_AND_VITALS} FROM {impute_knn_sql(HOURS)}"


def knn_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute vitals with the unweighted mean of the patient's three nearest rows."""
    return knn.impute_knn(
        read_hours(spark, data_dir).select(*ROW_KEYS, *VITALS), [knn.VITAL_FAMILY]
    )


KNN_WEIGHTED_SQL = f"SELECT {_KEYS_AND_LABS} FROM {impute_knn_sql(HOURS)}"


def impute_knn_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute labs with the inverse-distance weighted mean of the patient's five nearest rows."""
    return knn.impute_knn(
        read_hours(spark, data_dir).select(*ROW_KEYS, *LABS), [knn.LAB_FAMILY]
    )

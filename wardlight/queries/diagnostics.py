"""Queries that compare imputations with each other and with the original data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardlight.functions.missing import markers_to_null
from wardlight.operators import distributions
from wardlight.operators.correlation import correlation_differences, correlations
from wardlight.operators.quality import audit_fills
from wardlight.operators.reshape import MEASURE_NO, with_measure_names, unpivot_measures
from wardlight.plans import report
from wardlight.queries.shared_sql import (
    IMPUTATIONS,
    HOURS,
    KEYS_AND_MEASURES,
    impute_patient_day_sql,
    unpivot_sql,
    impute_mean_sql,
)
from wardlight.runtime import create_scratch_dir
from wardlight.schema import MEASURES, PATIENT_ATTRIBUTES
from wardlight.sources.tables import read_hours, read_table

_CORRELATION_COLUMNS = (*MEASURES, "iculos", *PATIENT_ATTRIBUTES)
_QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3"
_PEARSON = """
    a.measure AS column_a, b.measure AS column_b, count(a.v + b.v) AS n_pairs,
    if(count(DISTINCT a.v + 0 * b.v) > 1 AND count(DISTINCT b.v + 0 * a.v) > 1, corr(a.v, b.v), NULL) AS r
"""


def _read_stored_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return markers_to_null(read_table(spark, data_dir, "stored_fills"))


STACK_VARIANTS_SQL = f"""
    SELECT 'original' AS variant, {KEYS_AND_MEASURES} FROM {HOURS}
    UNION ALL SELECT fill_method || ' imputed', {KEYS_AND_MEASURES} FROM {IMPUTATIONS}
"""


def stack_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original rows with every stored imputation."""
    return report.union_stored_variants(
        read_hours(spark, data_dir), _read_stored_fills(spark, data_dir)
    )


KDE_COMPARISON_SQL = f"""
    WITH readings AS (SELECT variant, lactate AS v FROM ({STACK_VARIANTS_SQL}) WHERE lactate IS NOT NULL), curves AS (
        SELECT variant, count(*) AS n_values, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
               min(v) AS low, max(v) AS high, unnest(range(200))::INT AS point_no
        FROM readings GROUP BY variant HAVING low < high
    ), points AS (
        SELECT *, low - 3 * bandwidth + point_no * (high - low + 6 * bandwidth) / 199 AS x FROM curves
    ), sums AS (
        SELECT variant, point_no, n_values, bandwidth, x,
               sum(exp(-pow((x - v) / bandwidth, 2) / 2) / (n_values * bandwidth * sqrt(2 * pi()))) AS density
        FROM points JOIN readings USING (variant) GROUP BY ALL
    )
    SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM sums
"""


def kde_comparison(
    spark: SparkSession, data_dir: str, measure: str = "lactate"
) -> DataFrame:
    """Return the exact kernel density estimate of one measure for the original data and each stored imputation."""
    curves = distributions.density_curves(
        unpivot_measures(stack_variants(spark, data_dir), ["variant"], [measure]),
        ["variant"],
    )
    return curves.withColumn("density", expr("if(density < 1e-12, 0D, density)"))


def kde_all_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate every measure's KDE for the original data and each stored imputation, to 1% of the curve's peak."""
    values = unpivot_measures(stack_variants(spark, data_dir), ["variant", "row_id"])
    return with_measure_names(
        distributions.density_curves(values, ["variant", MEASURE_NO], binned=True)
    )


BOXPLOT_COMPARISON_SQL = f"""
    WITH readings AS (FROM {unpivot_sql(IMPUTATIONS, "fill_method")} WHERE v IS NOT NULL), boxes AS (
        SELECT fill_method, measure, count(*) AS n_values, {_QUARTILES},
               q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
        FROM readings GROUP BY fill_method, measure
    )
    SELECT fill_method, measure, n_values, q1, q2, q3, least(min(v) FILTER (v >= low_fence), q1) AS whisker_low,
           greatest(max(v) FILTER (v <= high_fence), q3) AS whisker_high,
           count(*) FILTER (v < low_fence) AS low_outliers, count(*) FILTER (v > high_fence) AS high_outliers
    FROM boxes JOIN readings USING (fill_method, measure) GROUP BY fill_method, measure, n_values, q1, q2, q3
"""


def boxplot_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, whiskers and outlier counts per measure and stored imputation."""
    values = unpivot_measures(_read_stored_fills(spark, data_dir), ["fill_method"])
    return with_measure_names(
        distributions.box_statistics(values, ["fill_method", MEASURE_NO])
    )


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of every measure per hospital, with a relative rank error of at most 0.001."""
    return distributions.estimate_quartiles(
        read_hours(spark, data_dir), ["hospital_id"], MEASURES
    )


CORRELATION_MATRIX_SQL = f"""
    WITH cells AS {unpivot_sql(HOURS, "row_id", _CORRELATION_COLUMNS)}
    SELECT column_a, column_b, n_pairs, round(r, 9) AS pearson_r
    FROM (SELECT {_PEARSON} FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.measure < b.measure GROUP BY ALL)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Pearson correlations of the measures, demographics and label, without imputation."""
    return correlations(read_hours(spark, data_dir), _CORRELATION_COLUMNS).withColumn(
        "pearson_r", F.round("pearson_r", 9)
    )


CORRELATION_DIFF_SQL = f"""
    WITH cells AS {unpivot_sql(IMPUTATIONS, "doc_id, fill_method")}, matrices AS (
        SELECT a.fill_method, {_PEARSON}
        FROM cells a JOIN cells b ON a.doc_id = b.doc_id AND a.measure < b.measure GROUP BY ALL
    )
    SELECT m.fill_method, column_a, column_b, round(m.r, 9) AS method_r, round(base.r, 9) AS base_r,
           round(m.r - base.r, 9) AS diff_r
    FROM matrices m LEFT JOIN (FROM matrices WHERE fill_method = 'hot-deck') base USING (column_a, column_b)
    WHERE m.fill_method != 'hot-deck'
"""


def correlation_diff(
    spark: SparkSession, data_dir: str, baseline: str = "hot-deck"
) -> DataFrame:
    """Compare each stored imputation's correlations with those of the ``baseline`` method."""
    return correlation_differences(
        _read_stored_fills(spark, data_dir), MEASURES, "fill_method", baseline
    )


STORED_FILL_AUDIT_SQL = f"""
    SELECT fill_method, s.measure, count(*) FILTER (o.row_id IS NULL) AS n_orphans,
           count(o.row_id) FILTER (o.v IS NULL AND s.v IS NOT NULL) AS n_filled,
           count(*) FILTER (o.v IS NOT NULL AND s.v IS NULL) AS n_lost,
           count(o.row_id) FILTER (o.v IS NULL AND s.v IS NULL) AS n_unfilled,
           count(*) FILTER (o.v = s.v) AS n_kept, count(*) FILTER (o.v != s.v) AS n_altered
    FROM {unpivot_sql(IMPUTATIONS, "row_id, fill_method")} s
    LEFT JOIN {unpivot_sql(HOURS, "row_id")} o ON s.row_id = o.row_id AND s.measure = o.measure
    GROUP BY ALL
"""


def stored_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each stored imputation filled, left missing, lost or altered, as a check before reuse."""
    return audit_fills(_read_stored_fills(spark, data_dir), read_hours(spark, data_dir))


IMPUTATION_REPORT_SQL = f"""
    WITH variants AS (
        SELECT 'original' AS variant, * FROM {HOURS}
        UNION ALL SELECT 'mean', * FROM {impute_mean_sql(HOURS)}
        UNION ALL SELECT 'custom-mean', * FROM {impute_patient_day_sql(HOURS)}
    )
    SELECT variant, measure, count(v) AS n_values, avg(v) AS mean_value, round(stddev_samp(v), 9) AS stddev_value,
           min(v) AS min_value, {_QUARTILES}, max(v) AS max_value
    FROM {unpivot_sql("variants", "variant")} GROUP BY variant, measure
"""


def imputation_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Summarize every measure before and after the two mean strategies, and write plotting tables to ``folder``."""
    return report.imputation_report(
        read_hours(spark, data_dir), folder or create_scratch_dir(spark, "report")
    )

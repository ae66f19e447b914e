"""Pieces that the DuckDB statements of several queries have in common.

They state each rule in the plainest way, with no thought for scale, and share no logic with the operators.
"""

from collections.abc import Sequence

from wardlight.schema import LABS, MEASURES, OPTIONAL_COLUMNS, VITALS


def each(
    template: str, columns: Sequence[str] = MEASURES, separator: str = ", "
) -> str:
    """``template`` once per column, with ``{c}`` standing for its name."""
    return separator.join(template.format(c=column) for column in columns)


def is_nan(column: str) -> str:
    """A test for NaN. DuckDB may fold ``isnan`` to false from Parquet statistics, which leave NaN out."""
    return f"({column}::VARCHAR LIKE '%nan')"


def normalize_nulls_sql(table: str, columns: Sequence[str] = OPTIONAL_COLUMNS) -> str:
    """``table`` with NaN and the sentinel as null."""
    without_markers = each(
        f"if({is_nan('{c}')} OR {{c}} = -9999, NULL, {{c}}) AS {{c}}", columns
    )
    return f"(SELECT * REPLACE ({without_markers}) FROM {table})"


def unpivot_sql(table: str, keep: str, columns: Sequence[str] = MEASURES) -> str:
    """One row per row of ``table`` and column, as ``measure`` and ``v``, nulls included."""
    names = each("'{c}'", columns)
    values = each("{c}", columns)
    return f"(SELECT {keep}, unnest([{names}]) AS measure, unnest([{values}]) AS v FROM {table})"


HOURS = normalize_nulls_sql("icu_hours")
IMPUTATIONS = normalize_nulls_sql("stored_fills", MEASURES)
ALL_MEASURES = each("{c}")
KEYS_AND_MEASURES = f"row_id, paciente, iculos, {ALL_MEASURES}"
OBSERVATION_SELECT_LIST = (
    f"row_id, paciente, iculos, icu_day, {ALL_MEASURES}, age, gender, sepsislabel"
)
MEASURE_KIND = f"if(measure IN {VITALS}, 'vital', 'lab')"
IS_HOLDOUT = (
    "paciente IN (SELECT paciente FROM holdout_patients WHERE paciente IS NOT NULL)"
)
SERIES_WINDOW_SPEC = "PARTITION BY paciente ORDER BY iculos, row_id"
OVER_PRECEDING = f"OVER ({SERIES_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
OVER_FOLLOWING = (
    f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
)
OVER_12_PRECEDING = f"OVER ({SERIES_WINDOW_SPEC} ROWS 12 PRECEDING)"
OVER_12_FOLLOWING = (
    f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)"
)

CONFUSION_COUNTS = """
    count(*) FILTER (true_label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (true_label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (true_label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (true_label = 1 AND prediction = 1) AS tp
"""
F1 = "if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn))"

UPDATED_HOURS = """(
    SELECT *, NULL::BIGINT AS update_id FROM icu_hours WHERE row_id NOT IN (SELECT row_id FROM hour_updates)
    UNION ALL BY NAME
    SELECT * EXCLUDE (withdrawn)
    FROM (FROM hour_updates QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC) = 1)
    WHERE NOT withdrawn
)"""


def impute_series_sql(
    table: str, vitals: Sequence[str] = VITALS, labs: Sequence[str] = LABS
) -> str:
    """``table`` with vitals interpolated and labs carried."""
    before = f"last_value({{c}} IGNORE NULLS) {OVER_PRECEDING}"
    after = f"first_value({{c}} IGNORE NULLS) {OVER_FOLLOWING}"
    start = f"max(if({{c}} IS NULL, NULL, nth)) {OVER_PRECEDING}"
    end = f"min(if({{c}} IS NULL, NULL, nth)) {OVER_FOLLOWING}"
    line = f"{before} + ({after} - {before}) * (nth - {start}) / ({end} - {start})"
    interpolated = each(f"coalesce({{c}}, {line}, {before}, {after}) AS {{c}}", vitals)
    earlier = f"last_value({{c}} IGNORE NULLS) {OVER_12_PRECEDING}"
    later = f"first_value({{c}} IGNORE NULLS) {OVER_12_FOLLOWING}"
    carried = each(f"coalesce({earlier}, {later}) AS {{c}}", labs)
    numbered = (
        f"(SELECT *, row_number() OVER ({SERIES_WINDOW_SPEC}) AS nth FROM {table})"
    )
    return (
        f"(SELECT * EXCLUDE (nth) REPLACE ({interpolated}, {carried}) FROM {numbered})"
    )


def impute_mean_sql(
    table: str, vitals: Sequence[str] = VITALS, labs: Sequence[str] = LABS
) -> str:
    """``table`` after the mean strategy."""
    with_means = each("coalesce({c}, avg({c}) OVER ()) AS {c}", (*vitals, *labs))
    return f"(SELECT * REPLACE ({with_means}) FROM {impute_series_sql(table, vitals, labs)})"


def impute_patient_day_sql(table: str) -> str:
    """``table`` after the patient-day strategy."""
    adjacent = "if(row_number() OVER w > 1, (coalesce(lag({c}) OVER w, 0) + lead({c}) OVER w) / 2, NULL)"
    vitals = each(f"coalesce({{c}}, {adjacent}, 0) AS {{c}}", VITALS)
    labs = each(
        "coalesce({c}, avg({c}) OVER (PARTITION BY paciente, icu_day), 0) AS {c}", LABS
    )
    return f"""(
        SELECT * REPLACE ({vitals}, {labs}) FROM {table}
        WINDOW w AS (PARTITION BY paciente, icu_day ORDER BY iculos, row_id)
    )"""


def nearest_donors_sql(table: str) -> str:
    """The kept donors of every missing cell of ``table``, found by comparing all rows of each patient."""

    def of_family(columns: Sequence[str], neighbours: int) -> str:
        squares = each("coalesce((a.{c} - b.{c}) * (a.{c} - b.{c}), 0)", columns, " + ")
        shared = each("(a.{c} + b.{c} IS NOT NULL)::INT", columns, " + ")
        pairs = f"""(
            SELECT a.row_id, paciente, b.row_id AS donor_row_id, round(sqrt(({squares}) / ({shared})), 6) AS distance,
                   {each("if(a.{c} IS NULL, b.{c}, NULL) AS {c}", columns)}
            FROM compared a JOIN compared b USING (paciente) WHERE {shared} > 0
        )"""
        return f"""
            SELECT row_id, measure,
                   row_number() OVER (PARTITION BY row_id, measure ORDER BY distance, donor_row_id)::INT AS donor_rank,
                   paciente, donor_row_id, distance, donor_value
            FROM {pairs} UNPIVOT (donor_value FOR measure IN ({each("{c}", columns)}))
            QUALIFY donor_rank <= {neighbours}
        """

    return f"(WITH compared AS (FROM {table}) {of_family(VITALS, 3)} UNION ALL {of_family(LABS, 5)})"


def impute_knn_sql(table: str) -> str:
    """``table`` after the nearest-neighbour strategy."""
    return f"""(
        WITH cells AS (
            SELECT row_id, measure,
                   CASE WHEN measure IN {VITALS} THEN avg(donor_value)
                        WHEN min(distance) = 0 THEN avg(donor_value) FILTER (distance = 0)
                        ELSE sum(donor_value / distance) / sum(1 / distance) END AS fill
            FROM {nearest_donors_sql(table)} GROUP BY row_id, measure
        ), fills AS (SELECT row_id, {each("max(fill) FILTER (measure = '{c}') AS {c}_fill")} FROM cells GROUP BY row_id)
        SELECT t.* REPLACE ({each("coalesce({c}, {c}_fill, avg({c}) OVER (PARTITION BY paciente)) AS {c}")})
        FROM {table} t LEFT JOIN fills USING (row_id)
    )"""


def bedside_scores_sql(table: str, tolerance: float = 0.0) -> str:
    """``table`` with the flags and sums of both bedside scores."""
    t = f"{tolerance}::DOUBLE"
    return f"""(
        SELECT *, if(temp_c > 38 + {t} OR temp_c < 36 - {t}, 1, 0) AS sirs_temp, if(hr > 90 + {t}, 1, 0) AS sirs_hr,
               if(resp > 20 + {t}, 1, 0) AS sirs_rr, if(wbc > 12000 + {t} OR wbc < 4000 - {t}, 1, 0) AS sirs_wbc,
               sirs_temp + sirs_hr + sirs_rr + sirs_wbc AS sirs_score,
               if(resp >= 22 - {t}, 1, 0) AS qsofa_rr, if(sbp <= 100 + {t}, 1, 0) AS qsofa_pas,
               qsofa_rr + qsofa_pas AS qsofa_score_partial
        FROM {table}
    )"""


def strata_sql(table: str, tolerance: float = 0.0, by: str = "paciente") -> str:
    """The flags and stratum of each patient of ``table``."""
    return f"""(
        SELECT {by}, count(*) AS n_rows, max(if(sepsislabel >= 1, 1, 0)) AS ever_septic,
               max(if(qsofa_score_partial >= 2, 1, 0)) AS ever_qsofa, max(if(sirs_score >= 2, 1, 0)) AS ever_sirs,
               concat(ever_septic, ever_qsofa, ever_sirs) AS stratum
        FROM {bedside_scores_sql(table, tolerance)} GROUP BY {by}
    )"""

"""K-nearest-neighbour (KNN) imputation: fill missing values from the most similar hours of the same patient.

Vitals and labs are compared separately, on unscaled, unimputed values; see :mod:`wardlight.functions.nearest`
for the distance. Ties go to the lower ``row_id``. A series of typical length is searched and imputed in a
single task, after one shuffle. A longer one is distributed across tasks by
:mod:`wardlight.operators.imputation.tiled_search`, with the same result.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.functions.arrow import (
    Batches,
    to_matrix,
    align_batches_to_groups,
    with_matrix,
)
from wardlight.functions.nearest import (
    CLOSED,
    EXACT,
    NO_DONOR,
    DistanceTolerance,
    find_donors_within_groups,
    nearest_donors,
    sift_donors,
)
from wardlight.functions.sql import array, case_when, aliased_exprs, with_columns
from wardlight.limits import SEARCH_ROWS
from wardlight.operators.imputation.tiled_search import (
    CELL_SCHEMA,
    ColumnFamily,
    build_cell_table,
    family_offsets,
    search_long_series,
)
from wardlight.operators.joins import attach
from wardlight.operators.reshape import MEASURE_NO, with_measure_names
from wardlight.runtime import checkpoint_dataframe, ship_package, get_shuffle_partitions
from wardlight.schema import LABS, VITALS

VITAL_FAMILY = ColumnFamily(VITALS, neighbours=3, by_distance=False)
LAB_FAMILY = ColumnFamily(LABS, neighbours=5, by_distance=True)
FAMILIES = (VITAL_FAMILY, LAB_FAMILY)

# Accurate enough for most uses, and lets the search prune most rows of a long series.
APPROX_TOLERANCE = DistanceTolerance(offset=0.1, factor=1.5)

# Maximum series lengths (exact, approximate) at which brute-force pairwise comparison is the faster method.
_MEASURED_ROWS = 640
_MEASURED_ROWS_WITH_SLACK = 192

_FILL_SCHEMA = f"row_id bigint, {MEASURE_NO} int, paciente bigint, n_donors int, donor_row_ids array<bigint>, fill_value double"


def impute_knn(
    hours: DataFrame,
    families: Sequence[ColumnFamily] = FAMILIES,
    slack: DistanceTolerance = EXACT,
) -> DataFrame:
    """Impute each null from its nearest donors, or with the patient's mean if no donor shares a column with its row.

    A measure that is never observed for a patient stays null. Other columns are preserved.
    """
    short_series, long_series = _split_by_series_length(hours)
    imputed_short = _partition_by_patient(short_series).mapInArrow(
        partial(_fill_batches, families, slack), hours.schema
    )
    if long_series is None:
        return imputed_short

    measures = _measures(families)
    cell_fills = _aggregate_donors(
        search_long_series(long_series, families, slack), families
    )
    row_fills = cell_fills.groupBy("row_id").agg(
        *aliased_exprs(
            {
                f"{c}_fill": f"max(if({MEASURE_NO} = {i}, fill_value, NULL))"
                for i, c in enumerate(measures)
            }
        )
    )
    means = checkpoint_dataframe(
        long_series.groupBy("paciente").agg(
            *aliased_exprs({f"{c}_mean": f"avg({c})" for c in measures})
        )
    )
    joined = attach(long_series, means, ["paciente"]).join(row_fills, "row_id", "left")
    fill_exprs = {c: f"coalesce({c}, {c}_fill, {c}_mean)" for c in measures}
    return imputed_short.unionByName(
        with_columns(joined, fill_exprs).select(hours.columns)
    )


def knn_donors(
    hours: DataFrame,
    families: Sequence[ColumnFamily] = FAMILIES,
    slack: DistanceTolerance = EXACT,
) -> DataFrame:
    """Return one row per missing cell and selected donor, with the donor's rank, ``row_id``, distance and value."""
    exploded = _find_donors(hours, families, slack).selectExpr(
        "*", "posexplode(donors) AS (place, donor)"
    )
    fields = (f"donor.{name}" for name in ("donor_row_id", "distance", "donor_value"))
    donors = exploded.selectExpr(
        "row_id", MEASURE_NO, "place + 1 AS donor_rank", "paciente", *fields
    )
    return with_measure_names(donors, _measures(families))


def knn_cell_fills(
    hours: DataFrame,
    families: Sequence[ColumnFamily] = FAMILIES,
    slack: DistanceTolerance = EXACT,
) -> DataFrame:
    """Return the donor IDs (nearest first) and the imputed value for each missing cell that has donors."""
    short_series, long_series = _split_by_series_length(
        hours.select("paciente", "row_id", *_measures(families))
    )
    cell_fills = _partition_by_patient(short_series).mapInArrow(
        partial(_iter_cell_fills, families, slack), _FILL_SCHEMA
    )
    if long_series is not None:
        cell_fills = cell_fills.unionByName(
            _aggregate_donors(
                search_long_series(long_series, families, slack), families
            )
        )
    return with_measure_names(cell_fills, _measures(families))


def _measures(families: Sequence[ColumnFamily]) -> list[str]:
    return [column for family in families for column in family.columns]


def _split_by_series_length(hours: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into series that fit in one task and longer series (``None`` if there are none)."""
    sizes = hours.groupBy("paciente").count()
    long_series_keys = checkpoint_dataframe(
        sizes.filter(col("count") > SEARCH_ROWS.of(hours.sparkSession)).select(
            "paciente"
        )
    )
    if long_series_keys.count() == 0:
        return hours, None
    # The long series are read many times, so checkpoint them to avoid repeated full table scans.
    long_series = checkpoint_dataframe(
        attach(hours, long_series_keys, ["paciente"], "left_semi")
    )
    return attach(hours, long_series_keys, ["paciente"], "left_anti"), long_series


def _partition_by_patient(hours: DataFrame) -> DataFrame:
    # The search is expensive relative to its input size, so set the partition count to prevent AQE coalescing.
    spark = hours.sparkSession
    ship_package(spark)
    target_partitions = min(
        get_shuffle_partitions(spark), hours.count() // SEARCH_ROWS.of(spark)
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, target_partitions)
    return hours.repartition(num_partitions, "paciente").sortWithinPartitions(
        "paciente", "row_id"
    )


def _find_donors(
    hours: DataFrame, families: Sequence[ColumnFamily], slack: DistanceTolerance
) -> DataFrame:
    short_series, long_series = _split_by_series_length(
        hours.select("paciente", "row_id", *_measures(families))
    )
    donors = _partition_by_patient(short_series).mapInArrow(
        partial(_find_donors_in_batches, families, slack), CELL_SCHEMA
    )
    return (
        donors
        if long_series is None
        else donors.unionByName(search_long_series(long_series, families, slack))
    )


def _aggregate_donors(cells: DataFrame, families: Sequence[ColumnFamily]) -> DataFrame:
    """Average each cell's donor values. With distance weighting, only zero-distance donors count if any exist."""
    is_distance_weighted = array(
        str(family.by_distance) for family in families for _ in family.columns
    )
    donors = [
        f"get(donors, {i})"
        for i in range(max(family.neighbours for family in families))
    ]

    def sum_sql(template: str) -> str:
        return f"({' + '.join(f'coalesce({template.format(donor)}, 0D)' for donor in donors)})"

    uniform_mean = f"{sum_sql('{0}.donor_value')} / size(donors)"
    exact_match_mean = f"{sum_sql('if({0}.distance = 0, {0}.donor_value, 0D)')} / {sum_sql('if({0}.distance = 0, 1D, 0D)')}"
    weighted_mean = f"{sum_sql('try_divide({0}.donor_value, {0}.distance)')} / {sum_sql('try_divide(1, {0}.distance)')}"
    branches = (f"NOT {is_distance_weighted}[{MEASURE_NO}]", uniform_mean), (
        f"{donors[0]}.distance = 0",
        exact_match_mean,
    )
    summary = {
        "n_donors": "size(donors)",
        "donor_row_ids": "donors.donor_row_id",
        "fill_value": case_when(*branches, otherwise=weighted_mean),
    }
    return cells.select("row_id", MEASURE_NO, "paciente", *aliased_exprs(summary))


def _search_batch(
    values: np.ndarray, patient_slices: list[slice], k: int, slack: DistanceTolerance
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest donors for each row of a batch among the rows of the same patient."""
    # Approximate results depend on traversal order, so short series also use the tree search in that mode.
    search, max_brute_force_rows = (
        (sift_donors, _MEASURED_ROWS)
        if slack == EXACT
        else (nearest_donors, _MEASURED_ROWS_WITH_SLACK)
    )
    valid_rows = np.flatnonzero(~np.isnan(values).all(axis=1))
    distances = np.full((*values.shape, k), np.inf)
    donor_idx = np.full((*values.shape, k), NO_DONOR, np.int32)
    values = values[valid_rows]
    original_idx = np.append(valid_rows, NO_DONOR)
    starts = valid_rows.searchsorted(
        [patient_slice.start for patient_slice in patient_slices]
    )
    sizes = np.diff(starts, append=len(valid_rows))

    is_short = (sizes > 1) & (sizes <= max_brute_force_rows)
    for rows, columns, nearest_distances, nearest_idx in find_donors_within_groups(
        values, starts[is_short], sizes[is_short], k
    ):
        distances[valid_rows[rows], columns], donor_idx[valid_rows[rows], columns] = (
            nearest_distances,
            original_idx[nearest_idx],
        )
    for rows in map(
        slice,
        starts[sizes > max_brute_force_rows],
        (starts + sizes)[sizes > max_brute_force_rows],
    ):
        limits = np.where(np.isnan(values[rows]), np.inf, CLOSED)
        distances[valid_rows[rows]], nearest_idx = search(
            values[rows], limits, values[rows], k, slack
        )
        donor_idx[valid_rows[rows]] = np.append(valid_rows[rows], NO_DONOR)[nearest_idx]
    return distances, donor_idx


def _find_donors_in_batches(
    families: Sequence[ColumnFamily], slack: DistanceTolerance, batches: Batches
) -> Batches:
    for batch, patient_slices in align_batches_to_groups(batches, "paciente"):
        for family, measure_offset in zip(families, family_offsets(families)):
            values = to_matrix(batch, family.columns)
            nearest = _search_batch(values, patient_slices, family.neighbours, slack)
            yield from build_cell_table(
                batch, measure_offset, nearest, batch["row_id"].to_numpy(), values
            ).to_batches()


def _compute_batch_fills(
    values: np.ndarray,
    patient_slices: list[slice],
    family: ColumnFamily,
    slack: DistanceTolerance,
) -> tuple[np.ndarray, ...]:
    """Return the row, column and donor indices and the imputed values of the cells that have donors."""
    distances, donor_idx = _search_batch(
        values, patient_slices, family.neighbours, slack
    )
    rows, columns = np.nonzero(donor_idx[:, :, 0] != NO_DONOR)
    distances = distances[rows, columns]
    donor_idx = donor_idx[rows, columns]

    weights = (donor_idx != NO_DONOR).astype(float)
    if family.by_distance:
        is_exact_match = distances == 0
        weights = np.where(
            is_exact_match[:, :1],
            is_exact_match,
            1 / np.where(is_exact_match, 1, distances),
        )
    donor_values = np.where(
        donor_idx == NO_DONOR, 0.0, values[donor_idx, columns[:, None]]
    )
    return (
        rows,
        columns,
        donor_idx,
        (weights * donor_values).sum(axis=1) / weights.sum(axis=1),
    )


def _iter_cell_fills(
    families: Sequence[ColumnFamily], slack: DistanceTolerance, batches: Batches
) -> Batches:
    for batch, patient_slices in align_batches_to_groups(batches, "paciente"):
        for family, measure_offset in zip(families, family_offsets(families)):
            rows, columns, donor_idx, fill_values = _compute_batch_fills(
                to_matrix(batch, family.columns), patient_slices, family, slack
            )
            has_donor = donor_idx != NO_DONOR
            counts = has_donor.sum(axis=1, dtype=np.int32)
            donor_ids = batch["row_id"].take(donor_idx[has_donor])
            yield pa.record_batch(
                {
                    "row_id": batch["row_id"].take(rows),
                    MEASURE_NO: (measure_offset + columns).astype(np.int32),
                    "paciente": batch["paciente"].take(rows),
                    "n_donors": counts,
                    "donor_row_ids": pa.ListArray.from_arrays(
                        np.append(0, counts).cumsum(dtype=np.int32), donor_ids
                    ),
                    "fill_value": fill_values,
                }
            )


def _fill_batches(
    families: Sequence[ColumnFamily], slack: DistanceTolerance, batches: Batches
) -> Batches:
    for batch, patient_slices in align_batches_to_groups(batches, "paciente"):
        for family in families:
            values = to_matrix(batch, family.columns)
            rows, columns, _, fill_values = _compute_batch_fills(
                values, patient_slices, family, slack
            )
            imputed = np.where(
                np.isnan(values), _patient_means(values, patient_slices), values
            )
            imputed[rows, columns] = fill_values
            batch = with_matrix(batch, family.columns, imputed)
        yield batch


def _patient_means(values: np.ndarray, patient_slices: list[slice]) -> np.ndarray:
    """Return the per-patient column mean for each cell, or NaN if the patient has no values in that column."""
    starts = [rows.start for rows in patient_slices]
    totals = np.add.reduceat(np.nan_to_num(values), starts)
    counts = np.add.reduceat(~np.isnan(values), starts, dtype=int)
    means = np.divide(
        totals, counts, out=np.full_like(totals, np.nan), where=counts > 0
    )
    return np.repeat(means, [rows.stop - rows.start for rows in patient_slices], axis=0)

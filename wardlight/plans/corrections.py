"""Tables that apply corrections, late rows and deletes incrementally, reading and writing only the affected data.

Rows are bucketed by ``stretch``, a range of row IDs. IDs increase with the feed, so a batch touches few ranges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardlight.functions.sql import array, aliased_exprs, where_wide, with_columns
from wardlight.operators import ordering
from wardlight.operators.imputation.means import column_means, fill_constants
from wardlight.operators.joins import attach
from wardlight.operators.series import CARRY_LIMIT, fill_series
from wardlight.runtime import checkpoint_dataframe, estimate_num_partitions
from wardlight.schema import MEASURES, ROW_KEYS, VITALS
from wardlight.sources.buckets import BucketedTable
from wardlight.sources.store import Table

# Each range holds 2 ** 20 row IDs, unless the table was created with a different stretch_bits.
STRETCH_BITS = 20

_BUCKETS = 4096
_PATIENT_BITS = 16

# Rows that share a patient, hour and row ID range are contiguous in their series.
_SEGMENT = ["paciente", "iculos", "stretch"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``, keeping the highest ``update_id``. Spark drops the other rows before the shuffle."""
    row_number_expr = "row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC)"
    return (
        with_columns(updates, {"_nth": row_number_expr}).filter("_nth = 1").drop("_nth")
    )


class ObservationTable:
    """The latest version of each hourly row, with the ``update_id`` that produced it.

    A withdrawn row is kept as a tombstone, so that an older update cannot restore it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stretch_bits: int = STRETCH_BITS
    ):
        self._rows = BucketedTable(
            spark,
            folder,
            ["row_id"],
            f"pmod(shiftright(row_id, {stretch_bits}), {_BUCKETS})",
        )

    def start_with(self, hours: DataFrame) -> None:
        """Run the initial load, unless the table has been loaded already."""
        if not self._rows.version():
            self._rows.merge(
                hours.selectExpr("*", "bigint(NULL) AS update_id", "false AS withdrawn")
            )

    def apply(self, updates: DataFrame) -> None:
        """Upsert ``updates``, tolerating out-of-order and duplicate delivery."""
        latest = checkpoint_dataframe(get_latest_updates(updates))
        stored = self._rows.read(self._rows.buckets_of(latest))
        applied = stored.filter("update_id IS NOT NULL").selectExpr(
            "row_id AS applied_to", "update_id AS applied_id"
        )
        is_stale = expr("row_id = applied_to AND update_id <= applied_id")
        self._rows.merge(
            latest.join(applied, is_stale, "left_anti").select(stored.columns)
        )

    def read(self) -> DataFrame:
        """Return the rows that have not been withdrawn, with their raw values."""
        return self._rows.read().filter("NOT withdrawn").drop("withdrawn")


class FilledSeriesTable:
    """Interpolated vitals and carried labs, updated by recomputing only the affected parts of each series.

    Each stored row has a bitmask of its observed values, so it can be re-imputed from this table alone. A narrow
    index of *segments*, bucketed by patient, determines which rows a change affects and which row ID ranges hold
    them. The column means shift with every change, so they are stored separately and applied on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stretch_bits: int = STRETCH_BITS
    ):
        patient_bucket_expr = f"pmod(shiftright(paciente, {_PATIENT_BITS}), {_BUCKETS})"
        self._stretch = f"shiftright(row_id, {stretch_bits}) AS stretch"
        self._rows = BucketedTable(
            spark, f"{folder}/rows", ["row_id"], f"pmod(stretch, {_BUCKETS})"
        )
        self._segments = BucketedTable(
            spark, f"{folder}/segments", _SEGMENT, patient_bucket_expr
        )
        self._means = Table(spark, f"{folder}/means")

    def apply(self, changes: DataFrame) -> DataFrame:
        """Upsert rows, delete those marked ``withdrawn``, and return the affected patients.

        ``changes`` has one row per ``row_id``, with missing values as null. The operation is idempotent. Segments
        are written before rows, so after a failure between the two writes the same changes must be reapplied.
        """
        if "withdrawn" not in changes.columns:
            changes = changes.withColumn("withdrawn", lit(False))
        observed_mask = " + ".join(
            f"if({c} IS NULL, 0, {1 << bit})" for bit, c in enumerate(MEASURES)
        )
        changes = changes.selectExpr(
            *ROW_KEYS,
            self._stretch,
            *MEASURES,
            f"{observed_mask} AS observed",
            "withdrawn",
        )
        upserts = changes.filter("NOT withdrawn")
        if not self._rows.version():
            # Nearly every row is its own segment, so an aggregation task holds all of its input rows.
            num_partitions = estimate_num_partitions(
                upserts.sparkSession, upserts.count() * len(upserts.columns)
            )
            self._segments.merge(
                _segments_of(
                    upserts.repartition(num_partitions, *_SEGMENT)
                    if num_partitions
                    else upserts
                )
            )
            self._rows.merge(fill_series(upserts))
            return upserts.select("paciente").distinct()

        bucket_rows = self._stored_near(changes)
        changed_segments = checkpoint_dataframe(
            _segments_of(
                bucket_rows.join(changes, "row_id", "left_semi").unionByName(upserts)
            )
        )
        segment_rows = bucket_rows.join(changed_segments, _SEGMENT, "left_semi")
        rebuilt_segments = _segments_of(
            segment_rows.join(changes, "row_id", "left_anti").unionByName(upserts)
        )
        self._segments.merge(
            changed_segments.select(_SEGMENT)
            .join(rebuilt_segments, _SEGMENT, "left")
            .fillna(0)
        )

        patients = changed_segments.select("paciente").distinct()
        segments = self._segments.read(self._segments.buckets_of(patients))
        segments = attach(
            segments, patients, ["paciente"], "left_semi", spread_by=_SEGMENT
        )
        to_recompute = checkpoint_dataframe(
            _find_segments_to_recompute(segments, changed_segments)
        )
        unchanged_rows = attach(
            self._stored_near(to_recompute), to_recompute, _SEGMENT, "inner"
        ).join(changes, "row_id", "left_anti")
        raw_exprs = {
            c: f"if(bit_get(observed, {bit}) = 1, {c}, NULL)"
            for bit, c in enumerate(MEASURES)
        }
        series = with_columns(
            unchanged_rows, raw_exprs | {"_stored": array(MEASURES)}
        ).unionByName(upserts, True)
        needs_update = f"coalesce(affected, true) AND NOT _stored <=> {array(MEASURES)}"
        updated_rows = where_wide(
            fill_series(checkpoint_dataframe(series)), needs_update
        ).drop("_stored", "affected")
        self._rows.merge(updated_rows.unionByName(changes.filter("withdrawn")))
        return patients

    def _stored_near(self, keys: DataFrame) -> DataFrame:
        return self._rows.read(self._rows.buckets_of(keys)).filter("NOT withdrawn")

    def read(self) -> DataFrame:
        """Return the rows after series imputation; values that it cannot fill are null."""
        return self._rows.read().filter("NOT withdrawn").select(*ROW_KEYS, *MEASURES)

    def update_means(self) -> None:
        """Refresh the stored column means if the rows have changed since they were computed."""
        version_tag = f"rows-{self._rows.version()}"
        if not self._means.holds(version_tag):
            self._means.replace(column_means(self.read()), version_tag)

    def read_with_means(self) -> DataFrame:
        """Return the rows imputed by the mean strategy, using up-to-date column means."""
        self.update_means()
        return fill_constants(self.read(), self._means.read().first().asDict())


def _segments_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_SEGMENT).agg(
        *aliased_exprs({"n_rows": "count(*)", "observed": "bit_or(observed)"})
    )


def _find_segments_to_recompute(
    segments: DataFrame, changed_segments: DataFrame
) -> DataFrame:
    """Return the segments ``affected`` by ``changed_segments``, plus those that their imputed values depend on.

    A change propagates between two segments unless they are separated by an observation of every vital and at least
    ``CARRY_LIMIT`` rows. Vitals that the patient has neither before nor after the change are ignored.
    """
    order_by = _SEGMENT[1:]
    counts = [
        *(f"bigint(bit_get(observed, {bit}))" for bit in range(len(VITALS))),
        "n_rows",
    ]
    totals = {
        f"through_{i}": ordering.running_sum(count) for i, count in enumerate(counts)
    }
    for bit in range(len(VITALS)):
        totals[f"ever_{bit}"] = ordering.group_sum(
            f"bit_get(observed | coalesce(changed, 0), {bit})"
        )
    limits = [*(f"sign(ever_{bit})" for bit in range(len(VITALS))), CARRY_LIMIT]
    inclusive_sums = [f"through_{i}" for i in range(len(counts))]
    exclusive_sums = [
        f"{total} - {count}" for total, count in zip(inclusive_sums, counts)
    ]

    def propagate_flag(df: DataFrame, is_source: str, output_col: str) -> DataFrame:
        nearest = {
            "behind": ordering.last_known(
                f"if({is_source}, {array(inclusive_sums)}, NULL)"
            ),
            "ahead": ordering.next_known(
                f"if({is_source}, {array(exclusive_sums)}, NULL)"
            ),
        }
        in_range = (
            f"least({exclusive_sums[j]} - behind[{j}], ahead[{j}] - {inclusive_sums[j]}) < {limit}"
            for j, limit in enumerate(limits)
        )
        flag_exprs = {
            output_col: f"coalesce({is_source} OR {' OR '.join(in_range)}, false)"
        }
        return with_columns(
            ordering.scan(checkpoint_dataframe(df), ["paciente"], order_by, nearest),
            flag_exprs,
        ).drop(*nearest)

    flagged = checkpoint_dataframe(
        segments.join(
            changed_segments.selectExpr(*_SEGMENT, "observed AS changed"),
            _SEGMENT,
            "left",
        )
    )
    affected = propagate_flag(
        ordering.scan(flagged, ["paciente"], order_by, totals),
        "changed IS NOT NULL",
        "affected",
    )
    return where_wide(propagate_flag(affected, "affected", "needed"), "needed").select(
        *_SEGMENT, "affected"
    )

"""Table storage queries: appends, named collection reads and drops, upserts and incremental refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight.functions.missing import markers_to_null
from wardlight.operators.imputation.means import impute_patient_day
from wardlight.operators.joins import attach
from wardlight.plans.corrections import (
    FilledSeriesTable,
    ObservationTable,
    get_latest_updates,
)
from wardlight.plans.imputations import (
    FILLED_COLUMNS,
    open_imputation_store,
    load_or_compute_collections,
)
from wardlight.queries.shared_sql import (
    OBSERVATION_SELECT_LIST,
    HOURS,
    KEYS_AND_MEASURES,
    UPDATED_HOURS,
    normalize_nulls_sql,
    impute_patient_day_sql,
    impute_mean_sql,
)
from wardlight.runtime import create_scratch_dir, checkpoint_dataframe
from wardlight.schema import OBSERVATION_COLUMNS
from wardlight.sources.named import CollectionStore
from wardlight.sources.store import Table
from wardlight.sources.tables import read_hours, read_table

TABLE_SCAN_SQL = "SELECT * EXCLUDE (doc_id) FROM stored_fills"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored imputations, dropping the store-generated ``doc_id`` column."""
    return read_table(spark, data_dir, "stored_fills").drop("doc_id")


TABLE_APPEND_SQL = f"SELECT {OBSERVATION_SELECT_LIST} FROM icu_hours UNION ALL SELECT {OBSERVATION_SELECT_LIST} FROM hour_updates WHERE NOT withdrawn"


def append_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations, append non-withdrawn updates without merging, and return the full table."""
    table = Table(spark, create_scratch_dir(spark, "hours"))
    table.replace(read_table(spark, data_dir, "icu_hours").select(*OBSERVATION_COLUMNS))
    table.append(
        read_table(spark, data_dir, "hour_updates")
        .filter("NOT withdrawn")
        .select(*OBSERVATION_COLUMNS)
    )
    return table.read()


MATERIALIZE_ONCE_SQL = f"""
    SELECT fill_method, true AS from_store, {KEYS_AND_MEASURES}
    FROM stored_fills WHERE fill_method IN ('hot-deck', 'custom-mean')
    UNION ALL
    SELECT 'custom-mean', false, {KEYS_AND_MEASURES} FROM {impute_patient_day_sql(HOURS)}
    WHERE 'custom-mean' NOT IN (SELECT fill_method FROM stored_fills)
"""


def materialize_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored ``hot-deck`` and ``custom-mean`` imputations, computing the latter if it is missing."""
    store = open_imputation_store(spark, create_scratch_dir(spark, "collections"))
    store.load(scan_table(spark, data_dir), "fill_method")
    builders = {"custom-mean": lambda: impute_patient_day(read_hours(spark, data_dir))}
    return load_or_compute_collections(store, ["hot-deck", "custom-mean"], builders)


DROP_COLLECTION_SQL = f"""
    SELECT doc_id, fill_method, {KEYS_AND_MEASURES} FROM stored_fills
    WHERE fill_method NOT IN ('Hot-Deck', 'never-stored')
"""


def drop_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and reopen the store, drop a partially loaded collection and a nonexistent one, and return the rest."""
    store_path = create_scratch_dir(spark, "collections")
    CollectionStore(spark, store_path).load(
        read_table(spark, data_dir, "stored_fills"), "fill_method"
    )
    store = CollectionStore(spark, store_path)
    for name in ("Hot-Deck", "never-stored"):
        store.drop(name)
    return store.read_all("fill_method").select(
        "doc_id", "fill_method", *FILLED_COLUMNS
    )


UPSERT_HOUR_UPDATES_SQL = (
    f"SELECT {OBSERVATION_SELECT_LIST}, hospital_id, update_id FROM {UPDATED_HOURS}"
)


def upsert_hour_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations, merge in corrections, late-arriving rows and deletes, and return the result."""
    table = ObservationTable(spark, create_scratch_dir(spark, "hours"))
    table.start_with(read_table(spark, data_dir, "icu_hours"))
    table.apply(read_table(spark, data_dir, "hour_updates"))
    return table.read().select(*OBSERVATION_COLUMNS, "hospital_id", "update_id")


REFRESH_IMPUTATION_SQL = f"""
    WITH touched AS (
        SELECT paciente FROM icu_hours WHERE row_id IN (SELECT row_id FROM hour_updates)
        UNION SELECT paciente FROM {UPDATED_HOURS} WHERE update_id IS NOT NULL
    )
    SELECT {KEYS_AND_MEASURES}, paciente IN (FROM touched) AS refreshed FROM {impute_mean_sql(normalize_nulls_sql(UPDATED_HOURS))}
"""


def refresh_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mean imputation, then refresh it incrementally; ``refreshed`` flags recomputed patients."""
    table = FilledSeriesTable(spark, create_scratch_dir(spark, "filled"))
    table.apply(read_hours(spark, data_dir))
    table.update_means()
    refreshed_df = table.apply(
        checkpoint_dataframe(
            markers_to_null(
                get_latest_updates(read_table(spark, data_dir, "hour_updates"))
            )
        )
    )
    flagged_df = attach(
        table.read_with_means(),
        refreshed_df.withColumn("refreshed", lit(True)),
        ["paciente"],
    )
    return flagged_df.fillna({"refreshed": False})

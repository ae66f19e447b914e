"""Streaming jobs that keep row-level tables up to date. The tables themselves are the only state."""

from pyspark.sql import DataFrame

from wardlight.functions.missing import markers_to_null
from wardlight.functions.scores import with_scores
from wardlight.models.classifier import BoostedTreesModel
from wardlight.operators.joins import attach
from wardlight.plans.corrections import FilledSeriesTable, ObservationTable
from wardlight.plans.intake import IngestionTables
from wardlight.schema import PREDICTION_TYPES, ROW_KEYS, to_ddl
from wardlight.sources.store import Table
from wardlight.streaming.feed import StreamJob

_SCORED_COLUMNS = (*ROW_KEYS, "score", "prediction")


def ingest_deliveries(deliveries_df: DataFrame, output_dir: str) -> StreamJob:
    """Ingest CSV deliveries as they arrive. The job's result is the file ingestion ledger."""
    tables = IngestionTables(deliveries_df.sparkSession, output_dir)
    return StreamJob(deliveries_df, output_dir, tables.load, tables.ledger.read)


def upsert_hours(
    updates_df: DataFrame, initial_df: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert updates into a table seeded with ``initial_df``. A replayed batch has no newer rows to write."""
    table = ObservationTable(updates_df.sparkSession, f"{output_dir}/table")
    table.start_with(initial_df)
    return StreamJob(
        updates_df, output_dir, lambda batch_df, _: table.apply(batch_df), table.read
    )


def impute_series_stream(hours_df: DataFrame, output_dir: str) -> StreamJob:
    """Incrementally impute each patient's series, updating previously written rows when late data arrives."""
    table = FilledSeriesTable(hours_df.sparkSession, f"{output_dir}/table")
    return StreamJob(
        markers_to_null(hours_df),
        output_dir,
        lambda batch_df, _: table.apply(batch_df),
        table.read,
    )


def score_hours(
    hours_df: DataFrame,
    model_path: str,
    output_dir: str,
    patients_df: DataFrame | None = None,
) -> StreamJob:
    """Score incoming rows with a saved model, optionally only for the patients in ``patients_df``.

    Features are derived from each row alone, so scores do not depend on micro-batch boundaries.
    """
    model = BoostedTreesModel.load(model_path)
    schema = to_ddl({name: PREDICTION_TYPES[name] for name in _SCORED_COLUMNS})
    table = Table(hours_df.sparkSession, f"{output_dir}/table", schema=schema)

    def score_and_append_batch(batch_df: DataFrame, tag: str) -> None:
        if patients_df is not None:
            batch_df = attach(
                batch_df,
                patients_df.select("paciente").distinct(),
                ["paciente"],
                "left_semi",
            )
        table.append(model.transform(batch_df).select(*_SCORED_COLUMNS), tag)

    return StreamJob(
        with_scores(markers_to_null(hours_df)),
        output_dir,
        score_and_append_batch,
        table.read,
    )

"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.made_up import column, series, to_frame
from wardlight.operators.series import fill_series
from wardlight.plans.corrections import FilledSeriesTable
from wardlight.plans.intake import IngestionTables
from wardlight.queries import intake, streams
from wardlight.queries.shared_sql import IS_HOLDOUT
from wardlight.schema import MEASURES, UPDATE_TYPES
from wardlight.sources.store import Table

_STREAMED_TABLES = {
    streams.stream_patient_strata: "icu_hours",
    streams.stream_bedside_board: "icu_hours",
    streams.stream_day_means: "icu_hours",
    streams.stream_hospital_alerts: "icu_hours",
    streams.stream_fill_series: "icu_hours",
    streams.stream_upsert_hours: "hour_updates",
    streams.stream_run_metrics: "test_predictions",
}


def _delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def _run_stream_with_restarts(
    spark, query, table_name: str, source_dir: str, work_dir: Path
):
    """Stream a table in three shuffled chunks, restarting the job for each and replaying the second batch."""
    data_dir = work_dir / "data"
    job_dir = work_dir / "job"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (data_dir / f"{table_name}.parquet").mkdir()
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    for chunk_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(table.num_rows), 3)
    ):
        pq.write_table(
            table.take(row_indices),
            data_dir / f"{table_name}.parquet" / f"{chunk_id}.parquet",
        )
        result = query(spark, str(data_dir), str(job_dir))
        if chunk_id == 1:
            _delete_last_commit(job_dir)
    return result


@pytest.mark.parametrize("query", _STREAMED_TABLES, ids=lambda query: query.__name__)
def test_restarted_stream_matches_batch_result(spark, awkward_dir, tmp_path, query):
    result = _run_stream_with_restarts(
        spark, query, _STREAMED_TABLES[query], awkward_dir, tmp_path
    )
    assert_same_rows(
        result, run_sql(awkward_dir, getattr(streams, f"{query.__name__.upper()}_SQL"))
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_fill_series,
        streams.stream_upsert_hours,
        streams.stream_run_metrics,
    ],
)
def test_stream_matches_batch_result_after_compaction(
    splitting_spark, awkward_dir, tmp_path, query
):
    result = _run_stream_with_restarts(
        splitting_spark, query, _STREAMED_TABLES[query], awkward_dir, tmp_path
    )
    assert_same_rows(
        result, run_sql(awkward_dir, getattr(streams, f"{query.__name__.upper()}_SQL"))
    )


def test_exports_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    ledger = _run_stream_with_restarts(
        spark, streams.stream_ingest_exports, "export_files", awkward_dir, tmp_path
    )
    tables = IngestionTables(spark, tmp_path / "job")
    assert_same_rows(ledger, run_sql(awkward_dir, streams.STREAM_INGEST_EXPORTS_SQL))
    assert_same_rows(
        tables.observations.read(), run_sql(awkward_dir, intake.INGEST_CSV_EXPORTS_SQL)
    )
    assert_same_rows(
        tables.quarantine.read(), run_sql(awkward_dir, intake.CSV_QUARANTINE_SQL)
    )


def test_holdout_rows_are_scored_exactly_once_and_match_batch_scores(
    spark, awkward_dir, tmp_path
):
    pdf = _run_stream_with_restarts(
        spark, streams.stream_model_scoring, "icu_hours", awkward_dir, tmp_path
    ).toPandas()
    assert sorted(pdf.row_id) == sorted(
        run_sql(awkward_dir, f"SELECT row_id FROM icu_hours WHERE {IS_HOLDOUT}")[
            0
        ].to_pylist()
    )
    assert (pdf.score == pdf.batch_score).all() and pdf.score.nunique() > 1


def test_late_row_rewrites_only_affected_imputed_values(spark, tmp_path):
    table = FilledSeriesTable(spark, tmp_path)
    table.apply(
        series(
            spark, paciente=[1, 1, 1, 2], iculos=[1, 2, 4, 1], hr=[60, None, 90, None]
        )
    )
    table.apply(series(spark, row_id=[9], iculos=[3], hr=[80]))
    assert column(table.read(), "hr") == [60, 70, 90, None, 80]
    assert column(table.read_with_means(), "hr")[3] == 75
    assert column(
        spark.read.parquet(Table(spark, tmp_path / "rows/buckets").commits()[-1].path),
        "hr",
    ) == [70, 80]


def test_late_row_in_long_series_reads_and_writes_only_nearby_buckets(spark, tmp_path):
    hours = range(2, 1_200, 2)
    hr_values, ph_values = (
        [None if hour % step else hour for hour in hours] for step in (6, 80)
    )
    initial_df = series(spark, iculos=hours, hr=hr_values, ph=ph_values)
    late_df = series(spark, row_id=[999], iculos=[639], hr=[5], ph=[6])
    table = FilledSeriesTable(spark, tmp_path, stretch_bits=6)
    table.apply(initial_df)

    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("rows/buckets/*/bucket=[!45]/*/*.parquet")
    }
    for path in unaffected_files:
        path.write_bytes(b"made unreadable for the test")
    table.apply(late_df)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) == 8
    assert {
        path.name[7:]
        for path in tmp_path.glob("rows/buckets/commit=0000000002*/bucket=*")
    } == {"4", "5", "15"}
    assert_same_rows(
        table.read(),
        fill_series(initial_df.union(late_df)).select(table.read().columns),
    )


def test_imputation_after_key_updates_and_deletes_matches_full_recompute(
    spark, tmp_path
):
    rng, table, rows = (
        random.Random(3),
        FilledSeriesTable(spark, tmp_path, stretch_bits=7),
        {},
    )

    def make_change(row_id: int) -> dict:
        values = {
            c: rng.random()
            for c in MEASURES
            if rng.random() < {"hr": 0.01, "ph": 0.03}.get(c, 0.5)
        }
        keys = {
            "row_id": row_id,
            "paciente": rng.choice((1, 1, 1, 2)),
            "iculos": rng.randrange(200),
        }
        return keys | values | {"withdrawn": rng.random() < 0.2}

    for _ in range(3):
        rare_measure_row_ids = [
            row_id for row_id, row in rows.items() if "hr" in row or "ph" in row
        ]
        changes = {
            i: make_change(i)
            for i in (
                *rng.sample(range(1_000), 4 if rows else 900),
                *rare_measure_row_ids[:3],
            )
        }
        rows |= changes
        table.apply(to_frame(spark, changes.values(), UPDATE_TYPES))
    expected_df = fill_series(
        to_frame(spark, rows.values(), UPDATE_TYPES).where("NOT withdrawn")
    )
    assert_same_rows(table.read(), expected_df.select(table.read().columns))

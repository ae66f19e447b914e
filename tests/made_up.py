"""Test data builders. All patients, hospitals, runs and corrupt lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlight.schema import (
    OBSERVATION_TYPES,
    DELIVERY_TYPES,
    HOUR_TYPES,
    LABS,
    MEASURES,
    PREDICTION_TYPES,
    UPDATE_TYPES,
    to_ddl,
)

NAN = float("nan")
SKEWED_PATIENT_ID = 9_999_999_999
NEW_YEAR = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Low cardinality makes ties common. Several values fall exactly on a clinical threshold.
_READINGS = {
    "hr": (0, 60, 89.5, 90, 91, 180),
    "temp_c": (35.9, 36, 37, 38, 38.1, 99.5),
    "resp": (12, 20, 21, 22, 30),
    "sbp": (85, 100, 101, 140),
    "wbc": (7.5, 3999, 4000, 9000, 12000, 12001),
    "chloride": (0.1,),
    "fibrinogen": (None,),
}


def to_arrow(rows: Sequence[Mapping], types: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )


def to_frame(
    spark: SparkSession, rows: Sequence[Mapping], types: Mapping[str, str] = HOUR_TYPES
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted columns with null."""
    return spark.createDataFrame(to_arrow(rows, types), to_ddl(types))


def series(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a time series from ``columns``, defaulting to consecutive hours of one patient-day."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return to_frame(
        spark,
        [
            {"row_id": n, "paciente": 1, "iculos": n, "icu_day": 1} | row
            for n, row in enumerate(rows, 1)
        ],
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``row_id``."""
    return [
        value
        for _, value in sorted(
            df.select("row_id", name).collect(), key=lambda row: row[0]
        )
    ]


def _random_measurements(rng: random.Random, lab_probability: float = 0.12) -> dict:
    all_missing = rng.random() < 0.08
    return {
        name: (
            rng.choice(_READINGS.get(name, (1.5, 2, 2.5, 7.25, 40)))
            if not all_missing
            and rng.random() < (lab_probability if name in LABS else 0.6)
            else rng.choice((None, NAN, -9999))
        )
        for name in MEASURES
    }


def _hour(rng: random.Random, row_id: int, patient_id: int, hour: int) -> dict:
    return {
        "row_id": row_id,
        "paciente": patient_id,
        "iculos": hour,
        "icu_day": rng.choice([(hour - 1) // 24 + 1] * 9 + [None, -9999, 7]),
        **_random_measurements(rng),
        "age": rng.choice((61.5, 70, 88, 45, None, NAN, -9999)),
        "gender": rng.choice((0, 1, 0, 1, None, -9999, 2)),
        "sepsislabel": (
            rng.choice([0] * 12 + [patient_id % 2] * 4 + [None, -9999])
            if row_id % 97
            else 2
        ),
        "hospital_id": rng.choice((1, 1, 2, 3, 99, None)),
        "charted_at": None if rng.random() < 0.05 else NEW_YEAR + timedelta(hours=hour),
        "received_at": NEW_YEAR,
    }


def edge_case_hours(seed: int = 5) -> list[dict]:
    """Generate 600 rows in random order, with duplicate and missing hours.

    The data is skewed: one patient has a third of the rows, while some have only one.
    """
    rng = random.Random(seed)
    patient_ids = (
        [SKEWED_PATIENT_ID] * 200
        + [-3] * 60
        + [0, 2**62]
        + [rng.randrange(1, 30) for _ in range(338)]
    )
    row_ids = rng.sample(range(-50, 5000), len(patient_ids))
    rows = [
        _hour(rng, row_id, patient_id, rng.randint(1, 60))
        for row_id, patient_id in zip(row_ids, patient_ids)
    ]
    return rng.sample(rows, len(rows))


def edge_case_deliveries() -> list[dict]:
    header = ",".join(OBSERVATION_TYPES)
    csv_texts = [
        None,
        "",
        header,
        f"{header}\n" + ",".join(["1"] * len(OBSERVATION_TYPES)) + f"\n{header}\n\n",
        '\ufeff"Paciente", ICULOS ,HR,hr,Remark\r\n7,1,80,oops,"a, ""quoted"" b"\r\n\r\n7,2," 81.5 ",,\r\n7,2,NA,1,x',
        "iculos,paciente,gender,age\n1,5,-9999.0,1e2\n2,5,1.0,3\n3,5,1,1e999",
        "iculos,paciente,gender,age\n+4,5,NaN,.5\n5,5,0,5.\n6,5,0,1d\n7,5,0,0x1",
        "paciente,iculos\n-9999,1\n1,\n1,2147483648\n9223372036854775807,1\n9223372036854775808,1\n1\n1,2,3\n \n,",
        "iculos,hr\n1,80\n2,Infinity\n",
    ]
    return [
        {
            "file_id": n,
            "hospital_id": n or None,
            "file_name": "envío 1.csv",
            "delivered_at": NEW_YEAR,
            "csv_text": text,
        }
        for n, text in enumerate(csv_texts + csv_texts[4:5])
    ]


def _random_predictions(rng: random.Random, hours: list[dict]) -> list[dict]:
    score_generators = {
        1: rng.random,
        2: lambda: rng.choice((0.0, -0.0, 0.25, 0.5, 0.75, 1.0, None, NAN)),
        3: lambda: None,
        4: lambda: 0.25,
        5: rng.random,
        6: rng.random,
        77: rng.random,
    }
    labels_by_run = {5: (0,), 6: (None, -9999), 77: (1,)}
    rows = [
        hour
        | {
            "run_id": run_id,
            "paciente": hour["paciente"] if rng.random() < 0.95 else 404,
            "true_label": rng.choice(
                labels_by_run.get(run_id, (0, 0, 0, 1, None, -9999))
            ),
            "prediction": rng.choice((0, 0, 1, 1, None, 3)),
            "score": generate_score(),
            "scored_at": rng.choice(
                (None, *(NEW_YEAR + timedelta(days=day, hours=23) for day in range(12)))
            ),
        }
        for run_id, generate_score in score_generators.items()
        for hour in rng.sample(hours, 250 if run_id < 3 else 30)
    ]
    return rows + rng.sample(rows, 60)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write a small version of every input table with nulls, duplicates, ties and dangling foreign keys."""
    rng = random.Random(11)
    hours = edge_case_hours()
    row_ids = [hour["row_id"] for hour in hours] + list(range(6000, 6030))
    updates = [
        _hour(
            rng,
            rng.choice(row_ids[-90:]),
            rng.choice((1, 2, 555, SKEWED_PATIENT_ID)),
            rng.randint(1, 70),
        )
        | {"update_id": update_id, "withdrawn": rng.random() < 0.3}
        for update_id in rng.sample(range(500), 40)
    ]
    fills = [
        rng.choice(hours)
        | _random_measurements(rng, 0.9)
        | {
            "doc_id": str(n),
            "fill_method": method,
            "row_id": rng.choice(row_ids),
        }
        for n, method in enumerate(
            ["hot-deck"] * 90 + ["a/b=c%"] * 40 + ["Hot-Deck"] * 3 + [""]
        )
    ]
    fold_predictions = [
        {"run_id": run_id, "candidate_no": candidate, "fold_no": fold, "row_id": n}
        | {
            "true_label": (0, 0, 1, None)[n % 4] if run_id < 3 else 0,
            "prediction": (n // (candidate // 2 + 2) + fold) % 2,
        }
        for run_id in (1, 2, 3)
        for candidate in range(4)
        for fold in range(3)
        for n in range(20)
        if run_id != 2 or fold != candidate % 3
    ]
    run_names = (
        "ward",
        "ward",
        "Ward ",
        None,
        "",
        "búsqueda/depth=5%",
        "x" * 400,
        None,
    )
    run_types = dict.fromkeys(
        ("experiment", "run_name", "training_algorithm", "strategy", "data_version"),
        "string",
    )
    tables = {
        "icu_hours": (hours, HOUR_TYPES),
        "hour_updates": (updates + updates[:6], UPDATE_TYPES),
        "export_files": (edge_case_deliveries(), DELIVERY_TYPES),
        "holdout_patients": (
            [{"paciente": p} for p in (1, 1, 4, 7, 8, 13, -3, None, 404)],
            {"paciente": "bigint"},
        ),
        "saved_splits": (
            [
                {
                    "row_id": rng.choice(row_ids),
                    "side": rng.choice(
                        ("train", "train", "test", "TEST", " train", None)
                    ),
                }
                for _ in range(600)
            ],
            {"row_id": "bigint", "side": "string"},
        ),
        "stored_fills": (
            fills,
            {"doc_id": "string", "fill_method": "string"}
            | {c: HOUR_TYPES[c] for c in ("row_id", "paciente", "iculos", *MEASURES)},
        ),
        "test_predictions": (_random_predictions(rng, hours), PREDICTION_TYPES),
        "fold_predictions": (
            fold_predictions,
            {"run_id": "bigint", "row_id": "bigint"}
            | dict.fromkeys(
                ("candidate_no", "fold_no", "true_label", "prediction"), "int"
            ),
        ),
        "hospitals": (
            [
                {"hospital_id": n, "hospital_name": "Same Name", "wbc_factor": f}
                for n, f in enumerate((1, 1000, None), 1)
            ],
            {"hospital_id": "bigint", "hospital_name": "string", "wbc_factor": "int"},
        ),
        "experiment_runs": (
            [
                {"run_id": n} | dict.fromkeys(run_types, name)
                for n, name in enumerate(run_names, 1)
            ],
            {"run_id": "bigint"} | run_types,
        ),
    }
    for name, (rows, types) in tables.items():
        pq.write_table(to_arrow(rows, types), output_dir / f"{name}.parquet")

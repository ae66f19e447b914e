"""Data ingestion: load CSV deliveries, and split observations into clean and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.quality import require_columns, rule_counts, with_failed_rules
from wardlight.runtime import run_concurrently, checkpoint_dataframe
from wardlight.schema import OBSERVATION_COLUMNS, HOUR_TYPES
from wardlight.sources import deliveries
from wardlight.sources.store import Table, replace_tables


class IngestionTables:
    """Target tables for CSV loads: typed ``observations``, a ``quarantine`` of bad lines, and a ``ledger`` of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.observations = Table(spark, f"{folder}/observations")
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self.ledger = Table(spark, f"{folder}/ledger")

    def load(self, files: DataFrame, tag: str = "") -> None:
        """Parse ``files`` once and append to all three tables. A retry with the same ``tag`` skips completed writes.

        The ledger is written last, so any file it lists has been fully loaded.
        """
        lines = checkpoint_dataframe(deliveries.parse_lines(files))
        run_concurrently(
            files.sparkSession,
            [
                lambda: self.observations.append(deliveries.accepted(lines), tag),
                lambda: self.quarantine.append(deliveries.rejected(lines), tag),
            ],
        )
        self.ledger.append(deliveries.ledger(files, lines), tag)


def validate(raw_hours: DataFrame, hospitals: DataFrame, folder: str) -> DataFrame:
    """Validate the raw observations and return the violation count per rule.

    Raises on a schema mismatch. Invalid rows are written, with their failed rules, to the ``quarantine`` table in
    ``folder``, and all others to ``clean``.
    """
    spark = raw_hours.sparkSession
    require_columns(
        raw_hours,
        {name: HOUR_TYPES[name] for name in (*OBSERVATION_COLUMNS, "hospital_id")},
    )
    require_columns(hospitals, {"hospital_id": "bigint"})
    checked = checkpoint_dataframe(with_failed_rules(raw_hours, hospitals))
    clean = checked.filter("size(failed_rules) = 0").drop("failed_rules")
    replace_tables(
        spark,
        folder,
        {"clean": clean, "quarantine": checked.filter("size(failed_rules) > 0")},
    )
    return rule_counts(checked)

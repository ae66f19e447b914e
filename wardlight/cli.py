"""Command-line interface for running an experiment from a settings file."""

import argparse
from collections.abc import Sequence
from pathlib import Path

import yaml

from wardlight.plans.experiment import Experiment, run_experiment
from wardlight.runtime import build_session
from wardlight.sources import files


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Prepare, tune, test and record a sepsis model."
    )
    parser.add_argument(
        "settings",
        type=Path,
        help="YAML file naming the experiment, run, algorithm and imputation",
    )
    parser.add_argument(
        "observations", help="file or folder with the hourly observations"
    )
    parser.add_argument(
        "output", help="folder for models, predictions and the results table"
    )
    parser.add_argument(
        "--format",
        choices=["csv", "parquet", "orc"],
        default="csv",
        help="format of the observations",
    )
    parser.add_argument(
        "--data-version",
        help="tag to record with the run (default: a fingerprint of the input files)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the experiment specified on the command line and print its tuning trials."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        experiment = Experiment.from_config(
            yaml.safe_load(args.settings.read_text()) or {}
        )
    except (OSError, ValueError, yaml.YAMLError) as exc:
        parser.error(str(exc))

    spark = build_session()
    input_path = args.observations
    observations = (
        input_path
        if args.format == "csv"
        else spark.read.format(args.format).load(input_path)
    )
    version = args.data_version or files.fingerprint(spark, input_path)
    result = run_experiment(spark, observations, experiment, args.output, version)
    result.trials.drop("fold_f1").show(len(result.search.trials))
    print(f"Model saved in {result.model_path}")

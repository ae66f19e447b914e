"""Readers for input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.missing import markers_to_null
from wardlight.schema import to_ddl
from wardlight.sources import files


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table without transformations."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly observations, normalizing all missing-value markers to null."""
    return markers_to_null(read_table(spark, data_dir, "icu_hours"))


def data_version(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a fingerprint of the tables' current state, used as the cache key for results derived from them."""
    return "-".join(
        files.fingerprint(spark, get_table_path(data_dir, name)) for name in table_names
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    column_types: Mapping[str, str],
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read a table as a stream with an explicit schema. New files are picked up in subsequent micro-batches."""
    # The file source requires a directory unless it is given a glob pattern, which can also match a single file.
    pattern = (
        files.escape_glob(get_table_path(data_dir, table_name)).removesuffix("parquet")
        + "{parquet}"
    )
    return (
        spark.readStream.schema(to_ddl(column_types))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pattern)
    )

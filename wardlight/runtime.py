"""Spark session setup and runtime utilities: shared directories, checkpointing and concurrency."""

import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.limits import WINDOW_CELLS
from wardlight.schema import to_ddl
from wardlight.sources import files

T = TypeVar("T")

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PACKAGE = Path(__file__).parent
_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "wardlight", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set the master, memory and partition counts via ``spark-submit`` or ``conf``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Sparse rows compress well, so even a small shuffle can benefit from using every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # The JVM does not JIT-compile methods above this size, which generated code for wide rows can exceed.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (conf or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. The path is stable across runs.

    Uses ``spark.checkpoint.dir``, falling back to the directory passed to ``setCheckpointDir``. Only a local-mode
    session may leave both unset, in which case a subdirectory of its warehouse is used.
    """
    sc = spark.sparkContext
    with _lock:
        # Spark stores each application's checkpoints in a randomly named subdirectory.
        shared_dir = (
            spark.conf.get(_CHECKPOINT_SETTING, None)
            or (sc.getCheckpointDir() or "").rpartition("/")[0]
        )
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/wardlight-shared"
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = (
        f"{get_shared_dir(spark)}/wardlight/scratch/{prefix}-{uuid.uuid4().hex}"
    )
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def lasting_folder(spark: SparkSession, job_name: str) -> str:
    """Return the directory where a job persists its results across runs."""
    return f"{get_shared_dir(spark)}/wardlight/jobs/{job_name}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe` for large data: Parquet is far smaller, but is kept until application exit."""
    path = f"{create_scratch_dir(df.sparkSession, 'parked')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE from coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_cells: int) -> int | None:
    """Estimate the partition count for a sort or window over ``num_cells``, or return None to let Spark choose.

    Spark sizes tasks by compressed shuffle bytes, which greatly underestimates sparse rows and added columns.
    """
    num_tasks = math.ceil(num_cells / WINDOW_CELLS.of(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        None
        if num_tasks <= min(num_cores, get_shuffle_partitions(spark))
        else math.ceil(num_tasks / num_cores) * num_cores
    )


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work, unless it already has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *partition_cols)
    )


def create_small_dataframe(
    spark: SparkSession,
    rows: Sequence[Mapping[str, object]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows. Uses Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(to_ddl(column_types))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently, up to ``max_workers`` if set, and return their results in order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max_workers or max(1, len(actions))) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Does nothing if the package was imported from an archive, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = (
            f"{create_scratch_dir(spark, 'package')}/wardlight-{uuid.uuid4().hex}.zip"
        )
        sc.addPyFile(files.write_bytes(spark, path, buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)

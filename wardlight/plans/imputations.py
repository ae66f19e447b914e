"""Persist imputation results, so that expensive ones are computed only once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight import __version__
from wardlight.operators.imputation.strategies import impute, strategy_name
from wardlight.operators.reshape import union_with_labels
from wardlight.schema import HOUR_TYPES, LABS, MEASURES, ROW_KEYS, VITALS, to_ddl
from wardlight.sources.named import CollectionStore
from wardlight.sources.store import Table, to_dir_name

FILLED_COLUMNS = (*ROW_KEYS, *MEASURES)


def load_or_compute_imputation(
    hours: DataFrame,
    strategy: str,
    folder: str,
    data_version: str,
    fill_value: float | None = None,
    vitals: Sequence[str] = VITALS,
    labs: Sequence[str] = LABS,
) -> DataFrame:
    """Return ``hours`` imputed by ``strategy``: read a completed result from ``folder``, or compute and store it.

    ``data_version`` must change whenever the rows do. The cache key combines it with the settings, the
    input schema and the library version, so a stale result is never served.
    """
    strategy = strategy_name(strategy)
    settings = f"{fill_value} {list(vitals)} {list(labs)}"
    cache_key = to_dir_name(
        f"{data_version} {settings} {__version__} {hours.schema.simpleString()}"
    )
    table = Table(hours.sparkSession, f"{folder}/{strategy}/{cache_key}")
    return table.read_or_compute(
        lambda: impute(hours, strategy, fill_value, vitals, labs)
    )


def open_imputation_store(spark: SparkSession, folder: str) -> CollectionStore:
    """Open the store of named imputed tables. IDs assigned to the rows by another store are not read."""
    return CollectionStore(
        spark, folder, to_ddl({name: HOUR_TYPES[name] for name in FILLED_COLUMNS})
    )


def load_or_compute_collections(
    store: CollectionStore,
    names: Sequence[str],
    builders: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """Union the named collections, adding a ``fill_method`` label and a ``from_store`` cache-hit flag.

    A missing collection is computed and stored first if it has an entry in ``builders``, and otherwise yields no rows.
    """
    dfs_by_name = {}
    for name in dict.fromkeys(names):
        is_stored = name in store
        if not is_stored and name in builders:
            store.append(name, builders[name]().select(*FILLED_COLUMNS))
        dfs_by_name[name] = store.read(name).select(
            lit(is_stored).alias("from_store"), "*"
        )
    return union_with_labels(dfs_by_name, "fill_method")

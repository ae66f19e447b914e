"""Reshape from wide format (one column per measure) to long format (one row per measure)."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from wardlight.functions.sql import array, name_at
from wardlight.schema import MEASURES, VITALS

# Long tables identify measures by index until reporting, because integers shuffle and group faster than strings.
MEASURE_NO = "measure_no"

MEASURE_KIND = f"if(measure IN {VITALS!r}, 'vital', 'lab')"


def cells(
    df: DataFrame,
    id_columns: Sequence[str],
    measures: Sequence[str] = MEASURES,
    cell_expr: Callable[[str], str] = str,
) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``id_columns``, ``measure_no`` and ``cell``.

    ``cell_expr`` maps a measure name to the SQL expression for ``cell``; the default is the measure column itself.
    """
    return df.selectExpr(
        *id_columns,
        f"posexplode({array(map(cell_expr, measures))}) AS ({MEASURE_NO}, cell)",
    )


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``id_columns``, ``measure_no`` and ``reading``."""
    return (
        cells(df, id_columns, measures)
        .withColumnRenamed("cell", "reading")
        .filter("reading IS NOT NULL")
    )


def with_measure_names(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace ``measure_no`` with the measure name."""
    name_expr = f"{name_at(measures, MEASURE_NO)} AS measure"
    return df.selectExpr(
        *(name_expr if column == MEASURE_NO else column for column in df.columns)
    )


def reindex_by_measure(
    summary: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Reindex a per-measure summary by measure name. Missing measures get zero counts and null statistics."""
    count_columns = [name for name, dtype in summary.dtypes if dtype == "bigint"]
    measure_index = summary.sparkSession.range(0, len(measures), 1, 1).selectExpr(
        f"int(id) AS {MEASURE_NO}"
    )
    return with_measure_names(
        measure_index.join(broadcast(summary), MEASURE_NO, "left").fillna(
            0, count_columns
        ),
        measures,
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same columns, recording each one's name in ``label_column``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)

"""Missing-value normalization. Source feeds use null, NaN or a sentinel; operators only handle null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.functions.sql import quote_identifier, with_columns
from wardlight.schema import OPTIONAL_COLUMNS, SENTINEL


def observed(column: str) -> str:
    """Return SQL for the value of ``column``, with NaN and the sentinel replaced by null."""
    return f"if({column} = {SENTINEL} OR isnan({column}), NULL, {column})"


def null_if_missing(field: str) -> str:
    """Return SQL for a text file field, with missing-value markers replaced by null."""
    return f"if({field} IN ('', 'NA', 'NaN') OR try_cast({field} AS double) <=> {SENTINEL}, NULL, {field})"


def markers_to_null(
    df: DataFrame, columns: Sequence[str] = OPTIONAL_COLUMNS
) -> DataFrame:
    """Replace NaN and the sentinel with null in ``columns``, skipping any that are not in ``df``.

    Run this before any other step, because Spark orders NaN above every number: ``NaN > 38`` is true.
    """
    existing = set(df.columns)
    return with_columns(
        df,
        {
            column: observed(quote_identifier(column))
            for column in columns
            if column in existing
        },
    )

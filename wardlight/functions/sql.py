"""Helpers for applying the same expression to many columns.

Wide projections are written as SQL strings, which need one JVM call per column. Building them
from ``Column`` objects takes several calls per operator and is about 30 times slower to plan.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_exprs(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of output names to SQL expressions."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    projection = {name: quote_identifier(name) for name in df.columns}
    projection |= {
        name: f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()
    }
    return df.selectExpr(*projection.values())


def where_wide(df: DataFrame, condition: str) -> DataFrame:
    """Filter on a ``condition`` that references many computed columns.

    Spark's constraint propagation would rewrite an ordinary filter for every subset of those columns,
    which takes time exponential in their number. A generator drops the same rows without adding a constraint.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def case_when(*branches: tuple[str, object], otherwise: object = "NULL") -> str:
    """Build SQL that returns the value of the first branch whose condition is true.

    Uses nested ``if`` instead of ``CASE`` because the generated code is about three times as fast in wide projections.
    """
    return (
        "".join(f"if({condition}, {value}, " for condition, value in branches)
        + f"{otherwise}"
        + ")" * len(branches)
    )


def array(items: Iterable[object]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(map(str, items))})"


def name_at(names: Sequence[str], position: str) -> str:
    """Build SQL that looks up the column name at zero-based ``position`` in ``names``."""
    return f"{array(map(repr, names))}[{position}]"

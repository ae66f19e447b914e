"""Summary statistics for box plots and density plots.

Operators take a long-format table of non-null values in ``reading`` and summarise each group of ``group_cols``.
Exact quantiles use cumulative counts over the distinct values, so no group has to fit in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wardlight.functions.sql import double, aliased_exprs, with_columns
from wardlight.operators import ordering, reshape
from wardlight.operators.joins import attach, null_safe_join
from wardlight.runtime import checkpoint_dataframe

_QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Outlier fences lie this many IQRs beyond Q1 and Q3. Values within the tolerance of a fence are not outliers.
_WHISKER_IQR_FACTOR = 1.5
_FENCE_TOLERANCE = 1e-9

# Number of grid points per density curve, and the margin beyond the data range in bandwidths.
CURVE_POINTS = 200
_CURVE_MARGIN = 3

# Beyond this many bandwidths the Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39

# Using 40 bins per bandwidth and truncating at 10 bandwidths keeps the error within 1% of the peak density.
_BINS_PER_BANDWIDTH = 40
_BINNED_KERNEL_CUTOFF = 10


def _value_counts(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return readings.groupBy(*group_cols, "reading").agg(count("*").alias("times"))


def _describe_value_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    scans = {
        "seen": ordering.running_sum("times"),
        "n": ordering.group_sum("times"),
        "total": ordering.group_sum("times * reading"),
    }

    def quantile_sql(probability: float) -> str:
        lower = f"min(if(seen > floor((n - 1) * {probability}D), reading, NULL))"
        upper = f"min(if(seen > ceil((n - 1) * {probability}D), reading, NULL))"
        return f"{lower} + ({upper} - {lower}) * ((max(n) - 1) * {probability}D % 1)"

    statistics = {
        "n_values": "sum(times)",
        "mean_value": "max(total / n)",
        "stddev_value": "sqrt(try_divide(sum(times * pow(reading - total / n, 2)), sum(times) - 1))",
        "min_value": "min(reading)",
        **{name: quantile_sql(probability) for name, probability in _QUARTILES.items()},
        "max_value": "max(reading)",
    }
    return (
        ordering.scan(counts, group_cols, ["reading"], scans)
        .groupBy(*group_cols)
        .agg(*aliased_exprs(statistics))
    )


def describe(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact, linearly interpolated quartiles."""
    return _describe_value_counts(
        checkpoint_dataframe(_value_counts(readings, group_cols)), group_cols
    )


def quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> list[list[float]]:
    """Return the exact quantiles that split each of a wide table's ``columns`` into equal-frequency bins."""
    group_cols = [reshape.MEASURE_NO]
    counts = checkpoint_dataframe(
        _value_counts(reshape.unpivot_measures(df, [], columns), group_cols)
    )
    scans = {"seen": ordering.running_sum("times"), "n": ordering.group_sum("times")}
    ranked = ordering.scan(counts, group_cols, ["reading"], scans)
    edges_df = ranked.filter(
        f"(seen - times) * {num_bins} DIV n < least(seen * {num_bins} DIV n, {num_bins - 1})"
    )
    edges = sorted(edges_df.select(*group_cols, "reading").collect())
    return [
        [edge for measure_no, edge in edges if measure_no == col_idx]
        for col_idx in range(len(columns))
    ]


def box_statistics(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts. A whisker never ends inside the box."""
    counts = checkpoint_dataframe(_value_counts(readings, group_cols))
    quartiles = checkpoint_dataframe(
        _describe_value_counts(counts, group_cols).select(*group_cols, *_QUARTILES)
    )
    fence_offset = f"{_WHISKER_IQR_FACTOR}D * (q3 - q1)"
    is_low_outlier = f"reading < q1 - {fence_offset} - {double(_FENCE_TOLERANCE)}"
    is_high_outlier = f"reading > q3 + {fence_offset} + {double(_FENCE_TOLERANCE)}"
    statistics = {
        "n_values": "sum(times)",
        **{name: f"max({name})" for name in _QUARTILES},
        "whisker_low": f"min(if({is_low_outlier}, q1, least(reading, q1)))",
        "whisker_high": f"max(if({is_high_outlier}, q3, greatest(reading, q3)))",
        "low_outliers": f"sum(if({is_low_outlier}, times, 0))",
        "high_outliers": f"sum(if({is_high_outlier}, times, 0))",
    }
    return (
        attach(counts, quartiles, group_cols, "inner", spread_by=["reading"])
        .groupBy(*group_cols)
        .agg(*aliased_exprs(statistics))
    )


def estimate_quartiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    accuracy: int = 4000,
) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max of a wide table's ``measures`` in one scan.

    Each quartile is an observed value with a rank error of at most the count divided by ``accuracy``.
    """
    probabilities = ", ".join(f"{probability}D" for probability in _QUARTILES.values())
    sketches = {
        c: f"struct(count({c}) n, min({c}) low, percentile_approx({c}, array({probabilities}), {accuracy}) q, max({c}) high)"
        for c in measures
    }
    long_df = (
        df.groupBy(*group_cols)
        .agg(*aliased_exprs(sketches))
        .unpivot(list(group_cols), list(measures), "measure", "sketch")
    )
    return long_df.filter("sketch.n > 0").selectExpr(
        *group_cols,
        "measure",
        "sketch.n AS n_values",
        "sketch.low AS min_value",
        *(
            f"sketch.q[{position}] AS {name}"
            for position, name in enumerate(_QUARTILES)
        ),
        "sketch.high AS max_value",
    )


def density_curves(
    readings: DataFrame, group_cols: Sequence[str], *, binned: bool = False
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group using Scott's bandwidth, skipping constant groups.

    Each distinct value contributes to the grid points within the kernel cutoff. With ``binned``, values are first
    aggregated to their bin's mean, which bounds the work per curve regardless of cardinality.
    """
    statistics = {
        "n_values": "count(*)",
        "spread": "stddev_samp(reading)",
        "low": "min(reading)",
        "high": "max(reading)",
    }
    group_stats = (
        readings.groupBy(*group_cols)
        .agg(*aliased_exprs(statistics))
        .filter("low < high")
    )
    grids = checkpoint_dataframe(
        with_columns(
            group_stats, {"bandwidth": "spread * pow(n_values, -0.2D)"}
        ).selectExpr(
            *group_cols,
            "n_values",
            "bandwidth",
            f"low - {_CURVE_MARGIN} * bandwidth AS start",
            f"(high - low + {2 * _CURVE_MARGIN} * bandwidth) / {CURVE_POINTS - 1} AS step",
        )
    )
    if binned:
        bins = attach(
            readings, grids, group_cols, "inner", spread_by=readings.columns
        ).groupBy(
            *grids.columns,
            expr(f"floor((reading - start) / bandwidth * {_BINS_PER_BANDWIDTH})"),
        )
        counts = bins.agg(
            *aliased_exprs({"reading": "avg(reading)", "times": "count(*)"})
        )
        cutoff = _BINNED_KERNEL_CUTOFF
    else:
        counts = attach(
            _value_counts(readings, group_cols),
            grids,
            group_cols,
            "inner",
            spread_by=["reading"],
        )
        cutoff = _KERNEL_CUTOFF

    first_point = (
        f"int(greatest(floor((reading - start - {cutoff} * bandwidth) / step), 0))"
    )
    last_point = f"int(least(ceil((reading - start + {cutoff} * bandwidth) / step), {CURVE_POINTS - 1}))"
    kernel = "times * exp(-pow((start + point_no * step - reading) / bandwidth, 2) / 2)"
    exploded = counts.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
    )
    kernel_sums = exploded.groupBy(*group_cols, "point_no").agg(
        *aliased_exprs({"mass": f"sum({kernel})"})
    )

    grid_points = grids.selectExpr(
        "*", f"explode(sequence(0, {CURVE_POINTS - 1})) AS point_no"
    )
    return null_safe_join(
        grid_points, kernel_sums, [*group_cols, "point_no"], "left"
    ).selectExpr(
        *group_cols,
        "point_no",
        "n_values",
        "bandwidth",
        "start + point_no * step AS x",
        f"coalesce(mass, 0) / (n_values * bandwidth * {double(math.sqrt(2 * math.pi))}) AS density",
    )

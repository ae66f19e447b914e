"""SQL expressions for a binary classifier's confusion matrix and the metrics derived from it."""

CELLS = ("tn", "fp", "fn", "tp")

# Both metrics reference the four count columns by name. F1 is for the positive class and is 0 when undefined.
ACCURACY = "try_divide(tp + tn, tn + fp + fn + tp)"
F1 = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)"


def is_binary(*columns: str) -> str:
    """Return a SQL predicate that is true when all ``columns`` are 0 or 1."""
    return " AND ".join(f"{column} IN (0, 1)" for column in columns)


def cell_counts(
    label_col: str = "true_label", prediction_col: str = "prediction"
) -> dict[str, str]:
    """Return SQL aggregates for the confusion matrix. Rows with values other than 0 or 1 are not counted."""
    return {
        "tn": f"count_if({label_col} = 0 AND {prediction_col} = 0)",
        "fp": f"count_if({label_col} = 0 AND {prediction_col} = 1)",
        "fn": f"count_if({label_col} = 1 AND {prediction_col} = 0)",
        "tp": f"count_if({label_col} = 1 AND {prediction_col} = 1)",
    }


def f1_sql(tp: str, fp: str, fn: str) -> str:
    """Build SQL for the positive-class F1 score from three count expressions. The score is 0 when undefined."""
    return f"coalesce(try_divide(2 * ({tp}), 2 * ({tp}) + ({fp}) + ({fn})), 0D)"

"""Aggregate and row-wise statistics that handle constant and very short series safely.

Arguments are column names or SQL expressions. Constant series are detected with ``min = max``,
because rounding error can leave a variance merged across tasks slightly different from zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_std(column: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant series."""
    is_constant = f"count({column}) > 1 AND min({column}) = max({column})"
    return F.expr(f"IF({is_constant}, 0D, stddev_samp({column}))")


def correlation(x: str, y: str) -> list[Column]:
    """Return the count (``pairs``) and Pearson correlation (``r``) of rows where both values are non-null.

    ``r`` is null if either series is constant, a case in which the built-in ``corr`` fails in ANSI mode.
    """
    paired_x = f"nvl2({y}, {x}, NULL)"
    paired_y = f"nvl2({x}, {y}, NULL)"
    both_vary = (
        f"min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})"
    )
    pearson_r = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    return [
        F.expr(f"count({x}, {y}) AS pairs"),
        F.expr(f"IF({both_vary}, {pearson_r}, NULL) AS r"),
    ]


def _mean_squared_error(actual: str, predicted: str) -> str:
    error = f"(({predicted}) - ({actual}))"
    return f"avg({error} * {error})"


def rmse(actual: str, predicted: str) -> Column:
    """Return the root mean squared error over rows where both values are non-null."""
    return F.expr(f"sqrt({_mean_squared_error(actual, predicted)})")


def mae(actual: str, predicted: str) -> Column:
    """Return the mean absolute error over rows where both values are non-null."""
    return F.expr(f"avg(abs(({predicted}) - ({actual})))")


def r_squared(actual: str, predicted: str) -> Column:
    """Return the coefficient of determination, ``1 - SSE / SST``.

    The result is null for fewer than two rows. For a constant target, it is 1 if the predictions
    are exact and 0 otherwise.
    """
    mse = _mean_squared_error(actual, predicted)
    return F.expr(f"""CASE WHEN count({actual}) < 2 THEN NULL
                 WHEN min({actual}) = max({actual}) THEN IF({mse} = 0, 1D, 0D)
                 ELSE 1 - try_divide({mse}, var_pop({actual})) END""")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of ``columns``, or null if any value is null."""
    return F.expr(f"({' + '.join(columns)}) / {len(columns)}")


def row_std(columns: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation of ``columns``, or null if any value is null.

    Subtracting the first value avoids catastrophic cancellation and gives exactly 0 for equal values.
    """
    count = len(columns)
    deltas = [f"({column} - {columns[0]})" for column in columns]
    total = f"({' + '.join(deltas)})"
    sum_squares = f"({' + '.join(f'{delta} * {delta}' for delta in deltas)})"
    return F.expr(
        f"sqrt(try_divide({count} * {sum_squares} - {total} * {total}, {count * (count - 1)}))"
    )

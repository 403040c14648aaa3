"""Exact quantiles that never gather a group's rows in one task.

The built-in ``percentile`` holds all of a group's distinct values in one task's memory. Here values
are counted first, and quantiles are read off running counts. All quantiles are interpolated
linearly at position ``p * (n - 1)`` of the sorted values.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokecast.functions.statistics import sample_std
from spokecast.functions.values import all_not_null

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Neighbouring buckets differ by 0.14%, so a group has some thousands of them at any row count.
_BUCKETS_PER_DOUBLING = 512

# Estimates are off by at most one ten-thousandth of the ranks.
_SKETCH_ACCURACY = 10_000


class _QuantilePosition(NamedTuple):
    """SQL for where a quantile lies among ``n`` sorted values, counted from 0."""

    floor: str
    ceiling: str
    fraction: str


def _quantile_position(p: float) -> _QuantilePosition:
    # Whole numbers keep this exact: as doubles, 0.02 * 350 lies a hair above 7.
    numerator, denominator = Fraction(p).limit_denominator(10_000).as_integer_ratio()
    scaled = f"{numerator} * (n - 1)"
    return _QuantilePosition(
        floor=f"({scaled} DIV {denominator})",
        ceiling=f"(({scaled} + {denominator - 1}) DIV {denominator})",
        fraction=f"({scaled} % {denominator} / {denominator})",
    )


def quantile_from_ranks(value: str, p: float, over: str = "") -> Column:
    """A quantile of rows that know ``n``, their group's size, and ``rank``, the running count.

    An aggregate, or a window function if ``over`` holds an ``OVER`` clause.
    """
    position = _quantile_position(p)
    lower = f"(min(IF(rank > {position.floor}, CAST({value} AS DOUBLE), NULL)) {over})"
    upper = (
        f"(min(IF(rank > {position.ceiling}, CAST({value} AS DOUBLE), NULL)) {over})"
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * (max({position.fraction}) {over})")


def describe_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean, spread and quartiles of a column that counts things, in groups of any size.

    Counts take few distinct values, so each task reduces its rows to a short frequency table.
    A group with only nulls gives ``n`` 0 and nulls.
    """
    group = Window.partitionBy(*keys)
    ranked = (
        rows.groupBy(*keys, F.col(value).cast("double").alias("value"))
        .agg(F.count(value).alias("times"))
        .withColumns(
            {
                "rank": F.sum("times").over(group.orderBy("value")),
                "n": F.sum("times").over(group),
                "total": F.expr("sum(times * value)").over(group),
            }
        )
        .withColumn("mean", F.try_divide("total", "n"))
    )
    variance = "try_divide(sum(times * (value - mean) * (value - mean)), max(n) - 1)"
    return ranked.groupBy(*keys).agg(
        F.expr("max(n) AS n"),
        F.expr("max(mean) AS mean"),
        F.expr(f"IF(max(n) > 1 AND count(value) = 1, 0D, sqrt({variance})) AS std"),
        F.expr("min(value) AS minimum"),
        *(quantile_from_ranks("value", p).alias(name) for name, p in QUARTILES.items()),
        F.expr("max(value) AS maximum"),
    )


def describe_daily_series(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """The figures of ``describe_counts`` in one shuffle, for groups of one row per day."""
    quartiles = F.percentile(value, list(QUARTILES.values()))
    return rows.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_std(value).alias("std"),
        F.min(value).cast("double").alias("minimum"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(value).cast("double").alias("maximum"),
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """``n`` and the named quantiles per non-null key, for a column of mostly distinct values.

    Counting the values in narrow logarithmic buckets tells in which buckets the wanted ranks lie.
    Only the distinct values of those buckets are sorted, each bucket in a task of its own.
    """
    # A bucket that cannot be null gives the join no filter to push down, so both uses of the
    # counted values stay the same plan and share one computation.
    bucket = f"nvl(floor(signum({value}) * log2(1 + abs({value})) * {_BUCKETS_PER_DOUBLING}), 0) AS bucket"
    values = (
        rows.filter(all_not_null((*keys, value)))
        .groupBy(*keys, value)
        .count()
        .selectExpr("*", bucket)
    )

    group = Window.partitionBy(*keys)
    holds_a_rank = " OR ".join(
        f"below <= {position.ceiling} AND {position.floor} < below + count"
        for position in map(_quantile_position, quantiles.values())
    )
    wanted = (
        values.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "below": F.sum("count").over(group.orderBy("bucket")) - F.col("count"),
                "n": F.sum("count").over(group),
            }
        )
        .filter(holds_a_rank)
        .drop("count")
    )

    in_bucket = Window.partitionBy(*keys, "bucket").orderBy(value)
    return (
        values.join(wanted, [*keys, "bucket"])
        .withColumn("rank", F.col("below") + F.sum("count").over(in_bucket))
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            *(
                quantile_from_ranks(value, p).alias(name)
                for name, p in quantiles.items()
            ),
        )
    )


def approx_quantiles(value: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Aggregates that estimate the named quantiles from one mergeable sketch, in a single pass."""
    sketch = F.percentile_approx(value, list(quantiles.values()), _SKETCH_ACCURACY)
    return [
        sketch[index].cast("double").alias(name) for index, name in enumerate(quantiles)
    ]

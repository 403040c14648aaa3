"""Watching whether what a model is given still resembles what it learnt from."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokecast.schemas import (
    CITY_DAY_KEY,
    NUMERIC_INPUT_COLUMNS,
    TARGET_COLUMN,
    WEATHER_MEASURES,
)
from spokecast.session import distribute_library, spread, stored

MONITORED_COLUMNS = (*NUMERIC_INPUT_COLUMNS, TARGET_COLUMN)

_SERIES_KEYS = ["city_id", "watched"]
# Below this standard deviation a column is constant, and has no scale to measure drift in.
_MIN_SPREAD = 1e-9
_DRIFT_STATS_SCHEMA = """city_id bigint, period date, watched bigint, n bigint, mean double,
    n_train bigint, train_mean double, train_std double, distance double"""


def feature_drift(rows: DataFrame, range_rows: int = 20_000) -> DataFrame:
    """How far each ``WATCHED`` column has moved from a city's training period, in each of its test months.

    Args:
        rows: Modelling rows. They are read several times, so pass a stored table.
        range_rows: A city of at most this many rows is compared in one task. A larger one's values are cut
            into about one range for this many rows. No result depends on it.

    Returns:
        Per ``city_id``, ``period`` and ``feature`` the month's ``n`` and ``mean``, the training period's
        ``n_train``, ``train_mean`` and ``train_std``, the exact area between their cumulative distribution
        functions as ``distance``, and that in standard deviations as ``drift``.
    """
    distribute_library(rows.sparkSession)
    listed = rows.selectExpr(
        "bigint(city_id) AS city_id",
        "IF(split = 'test', trunc(date, 'month'), NULL) AS period",
        f"CAST(array({', '.join(MONITORED_COLUMNS)}) AS ARRAY<DOUBLE>) AS values",
    )
    large = stored(
        listed.groupBy("city_id").count().filter(F.col("count") > range_rows), "cities"
    )
    small = spread(listed.join(large, "city_id", "left_anti"), "city_id")
    compared = small.groupBy("city_id").applyInArrow(
        _compute_drift_in_memory, _DRIFT_STATS_SCHEMA
    )
    if not large.isEmpty():
        compared = compared.unionByName(
            _compute_drift_distributed(
                listed.join(large, "city_id", "left_semi"), range_rows
            )
        )
    return compared.select(
        "city_id",
        "period",
        F.lit(list(MONITORED_COLUMNS))[F.col("watched")].alias("feature"),
        "n",
        "mean",
        F.expr("nvl(n_train, 0L) AS n_train"),
        "train_mean",
        "train_std",
        "distance",
        F.expr(f"IF(train_std >= {_MIN_SPREAD}, distance / train_std, NULL) AS drift"),
    )


def _compute_drift_in_memory(city: pa.Table) -> pa.Table:
    """``_COMPARED`` for all rows of a small city."""
    values = (
        city["values"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(city.num_rows, -1)
        .T
    )
    periods = city["period"].to_numpy()
    order = values.argsort(axis=1)
    widths = np.diff(np.take_along_axis(values, order, axis=1))
    in_train = np.isnat(periods)
    train = values[:, in_train]
    n_train = in_train.sum()
    unknown = pa.nulls(len(values), pa.float64())

    def shares(chosen: np.ndarray) -> np.ndarray:
        return chosen[order[:, :-1]].cumsum(axis=1) / max(chosen.sum(), 1)

    train_shares, months = shares(in_train), []
    common = {
        "city_id": pa.repeat(city["city_id"][0], len(values)),
        "watched": np.arange(len(values)),
        "n_train": np.full(len(values), n_train),
        "train_mean": train.mean(axis=1) if n_train else unknown,
        # Measured from one of its values, a constant column has no spread at all.
        "train_std": (
            (train - train[:, :1]).std(axis=1, ddof=1) if n_train > 1 else unknown
        ),
    }
    for period in np.unique(periods[~in_train]):
        own = periods == period
        distance = (
            (np.abs(shares(own) - train_shares) * widths).sum(axis=1)
            if n_train
            else unknown
        )
        month = {
            "period": np.full(len(values), period),
            "n": np.full(len(values), own.sum()),
        }
        months.append(
            pa.table(
                common
                | month
                | {"mean": values[:, own].mean(axis=1), "distance": distance}
            )
        )
    return pa.concat_tables(months).combine_chunks() if months else pa.table({})


def _compute_drift_distributed(listed: DataFrame, range_rows: int) -> DataFrame:
    """``_COMPARED`` for cities of any size."""
    values = listed.selectExpr(
        "city_id", "period", "posexplode(values) AS (watched, value)"
    )
    figures = (
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev("value").alias("std"),
    )
    moments = stored(values.groupBy(*_SERIES_KEYS, "period").agg(*figures), "moments")
    train = moments.filter("period IS NULL").selectExpr(
        *_SERIES_KEYS, "n n_train", "mean train_mean", "std train_std"
    )
    months = (
        moments.filter("period IS NOT NULL")
        .drop("std")
        .join(train, _SERIES_KEYS, "left")
    )
    return months.join(
        _compute_wasserstein_distances(values, moments, range_rows),
        [*_SERIES_KEYS, "period"],
        "left",
    )


def _compute_wasserstein_distances(
    values: DataFrame, moments: DataFrame, range_rows: int
) -> DataFrame:
    """The Wasserstein ``distance`` of every test month from the training period.

    Each period, of which the calendar allows only so many, is a column of counts, so the values are sorted
    once for all. Running counts start afresh in each range of values and are shifted by the ranges below,
    which spreads a large city over many tasks.
    """
    months = [
        month for (month,) in moments.select("period").dropna().distinct().collect()
    ]
    periods = {"train": "date(NULL)"} | {
        f"month{at}": f"DATE'{month}'" for at, month in enumerate(months)
    }
    scales = moments.groupBy(_SERIES_KEYS).agg(
        F.expr(f"ceil(sum(n) / {range_rows}) AS ranges"),
        F.expr("max_by(struct(mean, std), struct(n, period)) AS usual"),
    )
    place = f"0.5D + atan((value - usual.mean) / greatest(usual.std, {_MIN_SPREAD})) / {math.pi}D"
    steps = (
        values.join(scales, _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, F.expr(f"floor(ranges * ({place})) AS range"), "value")
        .agg(
            *(
                F.expr(f"count_if(period <=> {period}) AS {name}")
                for name, period in periods.items()
            )
        )
        .repartition(*_SERIES_KEYS, "range")
    )
    series = Window.partitionBy(_SERIES_KEYS)
    within = Window.partitionBy(*_SERIES_KEYS, "range").orderBy("value")
    sizes = (F.sum(name).alias(name) for name in periods)
    ranges = steps.groupBy(*_SERIES_KEYS, "range").agg(
        F.min("value").alias("low"), *sizes
    )
    ranges = ranges.select(
        *_SERIES_KEYS,
        "range",
        F.lead("low").over(series.orderBy("range")).alias("next_low"),
        *(
            (F.sum(name).over(series.orderBy("range")) - F.col(name)).alias(
                f"below_{name}"
            )
            for name in periods
        ),
        *(F.sum(name).over(series).alias(f"all_{name}") for name in periods),
    )
    shares = steps.join(ranges, [*_SERIES_KEYS, "range"]).select(
        *_SERIES_KEYS,
        (
            F.coalesce(F.lead("value").over(within), "next_low", "value")
            - F.col("value")
        ).alias("width"),
        *(
            F.try_divide(
                F.sum(own).over(within) + F.col(f"below_{own}"), f"all_{own}"
            ).alias(own)
            for own in periods
        ),
    )
    areas = (
        f"({period} AS period, sum(abs({name} - train) * width) AS distance)"
        for name, period in periods.items()
    )
    per_series = shares.groupBy(_SERIES_KEYS).agg(
        F.expr(f"array({', '.join(areas)}) AS areas")
    )
    return per_series.select(*_SERIES_KEYS, F.inline("areas"))


def weather_forecast_errors(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Per city and ``measure``, the ``n``, ``bias``, ``mae`` and ``rmse`` of forecast minus observation.

    Both tables have one row per city and day. Only days that both have count, and of these only the
    ones on which both know the measure.
    """
    paired = forecasts.alias("forecast").join(
        observed.alias("observed"), list(CITY_DAY_KEY)
    )
    errors = paired.selectExpr(
        "city_id",
        *(f"forecast.{own} - observed.{own} AS {own}" for own in WEATHER_MEASURES),
    )
    figures = (
        "count(error) AS n",
        "avg(error) AS bias",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
    )
    return (
        errors.unpivot("city_id", None, "measure", "error")
        .groupBy("city_id", "measure")
        .agg(*map(F.expr, figures))
    )

"""Exploratory analysis of district demand: seasonality and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.functions.calendar import MONTH_NAMES, weekday_name
from spokecast.functions.statistics import correlation
from spokecast.functions.values import all_not_null
from spokecast.operators.features import (
    DISTRICT_WINDOW,
    attach_calendar,
    attach_weather,
    build_calendar,
    city_totals,
    with_history_features,
)
from spokecast.schemas import (
    CALENDAR_COLUMNS,
    CITY_DAY_KEY,
    DISTRICT_KEY,
    DISTRICT_DAY_KEY,
    HISTORY_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_MEASURES,
)
from spokecast.settings import DEFAULTS, Settings

PREVIEW_FEATURES = (*CALENDAR_COLUMNS, *HISTORY_COLUMNS, *WEATHER_MEASURES)


def weekday_profile(demand_df: DataFrame) -> DataFrame:
    """Compute mean daily rentals per district and weekday, over the days that have data."""
    return demand_df.groupBy(*DISTRICT_KEY, F.weekday("date").alias("dow")).agg(
        weekday_name("min(date)").alias("dow_name"),
        F.count("*").alias("days"),
        F.avg("rentals").alias("mean_rentals"),
    )


def month_profile(demand_df: DataFrame) -> DataFrame:
    """Compute mean daily rentals per district and calendar month, across all years."""
    return demand_df.groupBy(*DISTRICT_KEY, F.month("date").alias("month")).agg(
        F.monthname(F.min("date")).alias("month_name"),
        F.count("*").alias("days"),
        F.avg("rentals").alias("mean_rentals"),
    )


def month_pivot(demand_df: DataFrame) -> DataFrame:
    """Compute the ``month_profile`` means as columns ``mean_jan`` to ``mean_dec`` in a single aggregation."""
    return demand_df.groupBy(*DISTRICT_KEY).agg(
        *(
            F.expr(
                f"avg(IF(month(date) = {month}, rentals, NULL)) AS mean_{name.lower()}"
            )
            for month, name in enumerate(MONTH_NAMES, start=1)
        )
    )


def city_weather_demand(demand_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Inner join each city's daily rental totals with its daily weather."""
    totals_df = city_totals(demand_df).withColumnRenamed("city_total", "total_rentals")
    return totals_df.join(
        weather_df.select(*CITY_DAY_KEY, *WEATHER_COLUMNS), list(CITY_DAY_KEY)
    )


def _correlate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    target_col: str,
    variable_col: str,
) -> DataFrame:
    unpivoted_df = df.unpivot([*keys, target_col], list(columns), variable_col, "value")
    return unpivoted_df.groupBy(*keys, variable_col).agg(
        *correlation("value", target_col)
    )


def weather_correlation(demand_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compute Pearson's r between each weather measure and a city's daily total, excluding nulls pairwise."""
    daily_df = city_weather_demand(demand_df, weather_df)
    return _correlate_columns(
        daily_df, ["city_id"], WEATHER_MEASURES, "total_rentals", "measure"
    )


def most_observed_district(demand_df: DataFrame) -> DataFrame:
    """Return each city's district with the most ``days`` of data, breaking ties by ascending name."""
    return (
        demand_df.groupBy(*DISTRICT_KEY)
        .count()
        .groupBy("city_id")
        .agg(
            F.expr("min_by(district, struct(-count, district)) AS district"),
            F.max("count").alias("days"),
        )
    )


def filter_most_observed_district(demand_df: DataFrame) -> DataFrame:
    """Return the demand rows of each city's most observed district."""
    return demand_df.join(
        most_observed_district(demand_df), list(DISTRICT_KEY), "left_semi"
    )


def feature_preview(
    demand_df: DataFrame, weather_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build candidate features from absolute, unmasked rentals for each city's most observed district."""
    history_df = with_history_features(
        filter_most_observed_district(demand_df), "rentals", targets=("rentals",)
    )
    return attach_calendar(
        attach_weather(history_df, weather_df), build_calendar(demand_df, settings)
    ).selectExpr(
        *DISTRICT_DAY_KEY,
        "rentals",
        *CALENDAR_COLUMNS,
        "season",
        *HISTORY_COLUMNS,
        *WEATHER_MEASURES,
        "rentals_tomorrow",
    )


def feature_correlation(preview_df: DataFrame) -> DataFrame:
    """Compute Pearson's r between each preview feature and tomorrow's rentals, using only complete rows."""
    target = F.when(all_not_null(PREVIEW_FEATURES), F.col("rentals_tomorrow"))
    labelled_df = preview_df.withColumn("target", target)
    return _correlate_columns(
        labelled_df, DISTRICT_KEY, PREVIEW_FEATURES, "target", "feature"
    )


def lag_autocorrelation(demand_df: DataFrame, max_lag: int = 21) -> DataFrame:
    """Compute the autocorrelation (Pearson's r) of each district's rentals at lags of 1 to ``max_lag`` rows."""
    lag_exprs = ", ".join(
        f"lag(rentals, {lag}) {DISTRICT_WINDOW}" for lag in range(1, max_lag + 1)
    )
    return (
        demand_df.selectExpr(*DISTRICT_KEY, "rentals", f"array({lag_exprs}) AS lags")
        .selectExpr(*DISTRICT_KEY, "rentals", "posexplode(lags) AS (position, earlier)")
        .groupBy(*DISTRICT_KEY, F.expr("position + 1 AS lag_rows"))
        .agg(*correlation("rentals", "earlier"))
    )

"""Feature engineering: outage masking, demand history, calendar and weather per district and day.

Every window partition here has one row per day, for either a district or a city's totals. Partition
size is therefore bounded by the number of days, regardless of city size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.functions.calendar import calendar_columns
from spokecast.functions.statistics import row_mean, row_std
from spokecast.operators.distributions import quantile_from_ranks
from spokecast.operators.weather import weather_features
from spokecast.schemas import (
    CITY_DAY_KEY,
    DISTRICT_KEY,
    FEATURE_COLUMNS,
    LAG_DAYS,
    ROLLING_WINDOW_DAYS,
)
from spokecast.settings import DEFAULTS, Settings

DISTRICT_WINDOW = "OVER (PARTITION BY city_id, district ORDER BY date)"

LOOKBACK_ROWS = max(*LAG_DAYS, *ROLLING_WINDOW_DAYS)


def city_totals(demand_df: DataFrame) -> DataFrame:
    """Sum rentals across districts into ``city_total``, per city and day."""
    return demand_df.groupBy(*CITY_DAY_KEY).agg(F.sum("rentals").alias("city_total"))


def flag_outage_days(demand_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag the days on which a city's total is strictly below the outage quantile of its daily totals.

    Such days indicate a feed outage rather than a real drop in demand.
    """
    window_spec = "PARTITION BY city_id ORDER BY city_total"
    city_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        city_totals(demand_df)
        .selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS rank",
            f"count(*) {city_window} AS n",
        )
        .withColumn(
            "threshold",
            quantile_from_ranks("city_total", settings.outage_quantile, city_window),
        )
        .selectExpr(
            *CITY_DAY_KEY,
            "city_total",
            "threshold",
            "city_total < threshold AS is_outage",
        )
    )


def outage_summary(outages_df: DataFrame) -> DataFrame:
    """Summarise ``flag_outage_days`` per city: the threshold, and the count and list of masked dates."""
    return outages_df.groupBy("city_id", "threshold").agg(
        F.count_if("is_outage").alias("masked_dates"),
        F.expr("sort_array(collect_list(IF(is_outage, date, NULL))) AS dates"),
    )


def mask_outages(demand_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    """Set ``rentals`` to null on outage days, keeping the rows, and add the columns of ``outages_df``."""
    joined_df = demand_df.join(outages_df, list(CITY_DAY_KEY), "left")
    return joined_df.withColumn("rentals", F.expr("IF(is_outage, NULL, rentals)"))


def attach_weather(df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Left join weather on city and date, leaving nulls where there is no match."""
    return df.join(weather_df, list(CITY_DAY_KEY), "left")


def build_calendar(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build weekday, month, weekend, holiday, season and daylight hours columns for each date in ``df``."""
    return df.select("date").distinct().withColumns(calendar_columns("date", settings))


def attach_calendar(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Left join the ``build_calendar`` table, which has one row per date and is always safe to broadcast."""
    return df.join(F.broadcast(calendar_df), "date", "left")


def with_history_features(
    df: DataFrame,
    value_col: str,
    targets: Sequence[str],
    lags: Sequence[int] = LAG_DAYS,
    window_sizes: Sequence[int] = ROLLING_WINDOW_DAYS,
) -> DataFrame:
    """Add lags and rolling statistics of ``value_col``, and ``<target>_tomorrow``, per district.

    Offsets count rows, not days. Rolling statistics cover preceding rows only and are null if any
    of those values is null. They are computed from the lag columns, so no window aggregate is needed.
    """
    lag_cols = [
        f"back_{offset}" for offset in range(1, max((*lags, *window_sizes)) + 1)
    ]
    # Cast once up front. Casting each lag would alias them all, and Spark propagates constraints for
    # every combination of original and aliased names, so planning time would double with each lag.
    lagged_df = df.withColumn("level", F.col(value_col).cast("double")).selectExpr(
        "*",
        *(
            f"lag(level, {offset}) {DISTRICT_WINDOW} AS {name}"
            for offset, name in enumerate(lag_cols, start=1)
        ),
        *(
            f"lead({target}) {DISTRICT_WINDOW} AS {target}_tomorrow"
            for target in targets
        ),
    )
    history_cols = {f"lag_{lag}d": F.col(lag_cols[lag - 1]) for lag in lags}
    for window_size in window_sizes:
        history_cols[f"roll_{window_size}d_mean"] = row_mean(lag_cols[:window_size])
        history_cols[f"roll_{window_size}d_std"] = row_std(lag_cols[:window_size])
    return lagged_df.withColumns(history_cols).drop("level", *lag_cols)


def with_demand_history(demand_df: DataFrame) -> DataFrame:
    """Add ``relative_demand`` (rentals per active station), its history features and the targets.

    Normalising by station count keeps days comparable as stations open and close.
    """
    rates_df = demand_df.withColumn(
        "relative_demand", F.try_divide("rentals", "active_stations")
    )
    return with_history_features(
        rates_df, "relative_demand", targets=("relative_demand", "rentals")
    )


def _get_lookback_rows(demand_df: DataFrame) -> DataFrame:
    """Return each district's latest row and the preceding rows needed for its history features."""
    recency_rank = F.expr(
        "row_number() OVER (PARTITION BY city_id, district ORDER BY date DESC)"
    )
    return (
        demand_df.withColumn("age", recency_rank)
        .filter(F.col("age") <= 1 + LOOKBACK_ROWS)
        .drop("age")
    )


def build_features(
    demand_df: DataFrame,
    weather_df: DataFrame,
    settings: Settings = DEFAULTS,
    outages_df: DataFrame | None = None,
) -> DataFrame:
    """Build the feature matrix with one row per district-day, including incomplete rows.

    Args:
        demand_df: Rentals and active stations per city, district and date.
        weather_df: Daily weather per city and date.
        settings: Provides the calendar configuration and the outage quantile.
        outages_df: Precomputed ``is_outage`` flags by city and date. Derived from demand if omitted.
    """
    outages_df = (
        flag_outage_days(demand_df, settings) if outages_df is None else outages_df
    )
    masked_df = mask_outages(demand_df, outages_df.filter("is_outage"))
    return assemble_features(
        masked_df, weather_features(weather_df), build_calendar(demand_df, settings)
    )


def assemble_features(
    demand_df: DataFrame, weather_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Build feature rows from already masked demand, the ``weather_features`` output and the calendar."""
    # Join weather before the window: it has the same join keys as the outages, and rows are still narrow.
    history_df = with_demand_history(attach_weather(demand_df, weather_df))
    return (
        attach_calendar(history_df, calendar_df)
        .withColumn(
            "apparent_temp_x_weekend", F.expr("apparent_temperature * is_weekend + 0D")
        )
        .selectExpr(*FEATURE_COLUMNS)
    )


def build_latest_features(
    demand_df: DataFrame, weather_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature rows for each city's latest demand date.

    Outage detection uses the city's full history; everything else needs only the last two weeks.
    """
    masked_df = mask_outages(
        _get_lookback_rows(demand_df),
        flag_outage_days(demand_df, settings).filter("is_outage"),
    )
    latest_dates_df = demand_df.groupBy("city_id").agg(F.max("date").alias("date"))
    features_df = assemble_features(
        masked_df,
        weather_features(weather_df),
        build_calendar(latest_dates_df, settings),
    )
    return features_df.join(latest_dates_df, list(CITY_DAY_KEY), "left_semi")


def filter_valid_days(demand_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    """Drop the district-days on which the city had an outage or zero rentals."""
    return demand_df.join(
        outages_df.filter("is_outage OR city_total = 0"),
        list(CITY_DAY_KEY),
        "left_anti",
    )


def find_short_history_districts(
    demand_df: DataFrame, as_of_date: date, outages_df: DataFrame
) -> DataFrame:
    """Return the districts in ``build_features_as_of`` that have too few valid days before ``as_of_date``."""
    by_district = filter_valid_days(
        demand_df.filter(F.col("date") <= as_of_date), outages_df
    ).groupBy(*DISTRICT_KEY)
    coverage_df = by_district.agg(
        F.max("date").alias("last"),
        F.count_if(F.col("date") < as_of_date).alias("days"),
    )
    return coverage_df.filter(
        (F.datediff(F.lit(as_of_date), "last") <= LOOKBACK_ROWS)
        & (F.col("days") < LOOKBACK_ROWS)
    ).select(*DISTRICT_KEY)


def build_features_as_of(
    demand_df: DataFrame,
    weather_df: DataFrame,
    as_of_date: date,
    settings: Settings = DEFAULTS,
    outages_df: DataFrame | None = None,
) -> DataFrame:
    """Build a row for ``as_of_date`` per district seen in the two weeks up to it, even during an outage.

    In the feature matrix, one outage leaves a district with null inputs for two weeks. Here the history
    skips outages and zero-rental days, as it does missing days, and ``history_until`` is the last date
    it includes. The station count comes from the latest valid day.
    If ``demand_df`` holds only recent data, pass the ``flag_outage_days`` output for the full history.
    """
    as_of_demand_df = demand_df.filter(F.col("date") <= as_of_date)
    outages_df = (
        flag_outage_days(as_of_demand_df, settings)
        if outages_df is None
        else outages_df
    )
    valid_df = filter_valid_days(as_of_demand_df, outages_df)
    current_df = (
        valid_df.filter(F.datediff(F.lit(as_of_date), "date") <= LOOKBACK_ROWS)
        .groupBy(*DISTRICT_KEY)
        .agg(
            F.lit(as_of_date).alias("date"),
            F.max_by("active_stations", "date").alias("active_stations"),
        )
    )
    lookback_df = _get_lookback_rows(
        valid_df.filter(F.col("date") < as_of_date).unionByName(
            current_df, allowMissingColumns=True
        )
    )
    calendar_df = build_calendar(
        demand_df.sparkSession.range(1).select(F.lit(as_of_date).alias("date")),
        settings,
    )
    return (
        assemble_features(lookback_df, weather_features(weather_df), calendar_df)
        .withColumn("history_until", F.expr(f"lag(date) {DISTRICT_WINDOW}"))
        .filter(F.col("date") == as_of_date)
    )

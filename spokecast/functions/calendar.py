"""Calendar features for demand forecasting: weekday, season, public holidays and daylight hours."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokecast.settings import Holidays, Settings

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Spencer's (1971) Fourier series for the sun's declination in radians: the constant term, then
# the cosine and sine coefficients of the first three harmonics.
_DECLINATION_CONSTANT = 0.006918
_DECLINATION_HARMONICS = (
    (-0.399912, 0.070257),
    (-0.006758, 0.000907),
    (-0.002697, 0.00148),
)


def weekday_name(date_col: str) -> Column:
    """Return the weekday name, ``Monday`` to ``Sunday``."""
    return F.expr(f"date_format({date_col}, 'EEEE')")


def season(date_col: str) -> Column:
    """Return the meteorological season; winter is December to February."""
    season_index = f"CAST(month({date_col}) % 12 DIV 3 AS INT)"
    return F.expr(f"elt({season_index} + 1, 'winter', 'spring', 'summer', 'autumn')")


def easter_sunday(year: str) -> Column:
    """Return the date of Gregorian Easter, the Sunday after the paschal full moon, using Gauss's algorithm."""
    metonic_year = f"({year} % 19)"
    century = f"({year} DIV 100)"
    century_correction = f"15 + (3 * {century} + 3) DIV 4 - (8 * {century} + 13) DIV 25"
    full_moon_offset = f"((19 * {metonic_year} + {century_correction}) % 30)"
    days_after_equinox = f"CAST({full_moon_offset} - ({full_moon_offset} + {metonic_year} DIV 11) DIV 29 AS INT)"
    return F.expr(
        f"next_day(date_add(make_date({year}, 3, 21), {days_after_equinox}), 'Sunday')"
    )


def is_holiday(date_col: str, holidays: Holidays) -> Column:
    """Return 1 on a public holiday and 0 otherwise. The rules apply to any year."""
    conditions = [
        f"month({date_col}) = {month} AND day({date_col}) = {day_of_month} AND year({date_col}) >= {first_year}"
        for month, day_of_month, first_year in holidays.yearly
    ]
    conditions += [f"{date_col} = DATE'{one_off}'" for one_off in holidays.one_offs]
    is_movable_holiday = F.datediff(date_col, easter_sunday(f"year({date_col})")).isin(
        *holidays.easter_offsets
    )
    return F.when(
        F.expr(" OR ".join(conditions) or "false") | is_movable_holiday, 1
    ).otherwise(0)


def daylight_hours(date_col: str, latitude: float) -> Column:
    """Return the hours from sunrise to sunset: 0 during polar night and 24 during polar day."""
    day_angle = f"(2 * pi() * (dayofyear({date_col}) - 1) / 365)"
    harmonic_terms = " + ".join(
        f"{cos_coeff}D * cos({order} * {day_angle}) + {sin_coeff}D * sin({order} * {day_angle})"
        for order, (cos_coeff, sin_coeff) in enumerate(_DECLINATION_HARMONICS, start=1)
    )
    cos_hour_angle = f"{-math.tan(math.radians(latitude))}D * tan({_DECLINATION_CONSTANT}D + {harmonic_terms})"
    return F.expr(f"24 / pi() * acos(greatest(-1D, least(1D, {cos_hour_angle})))")


def calendar_columns(date_col: str, settings: Settings) -> dict[str, Column]:
    """Return all calendar features of a date, keyed by column name. ``dow`` is 0 for Monday."""
    return {
        "dow": F.weekday(date_col),
        "month": F.month(date_col),
        "is_weekend": F.expr(f"CAST(weekday({date_col}) >= 5 AS INT)"),
        "is_holiday": is_holiday(date_col, settings.holidays),
        "season": season(date_col),
        "daylight_hours": daylight_hours(date_col, settings.latitude),
    }

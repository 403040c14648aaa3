"""Deployment configuration: bike systems, calendar and modelling scope."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Holidays:
    """Rules for a region's public holidays.

    Attributes:
        yearly: ``(month, day, first year)`` of each fixed-date holiday.
        easter_offsets: Offsets of the movable holidays from Easter Sunday, in days.
        one_offs: Non-recurring dates. A calendar without rules can list all its holidays here.
    """

    yearly: tuple[tuple[int, int, int], ...] = ()
    easter_offsets: tuple[int, ...] = ()
    one_offs: tuple[date, ...] = ()


# The public holidays of the state of Berlin.
BERLIN_HOLIDAYS = Holidays(
    yearly=((1, 1, 1), (3, 8, 2019), (5, 1, 1), (10, 3, 1), (12, 25, 1), (12, 26, 1)),
    easter_offsets=(-2, 1, 39, 50),
    one_offs=(date(2017, 10, 31), date(2020, 5, 8), date(2025, 5, 8)),
)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all operators and jobs.

    Attributes:
        systems: Tags of the bike systems to include, in priority order. A station's location comes
            from the first system that lists it.
        time_zone: Time zone that defines the calendar days for demand and weather reporting.
        latitude: Degrees north, used to compute daylight hours.
        holidays: The public holiday calendar.
        home_city_id: The ``city_id`` assigned to tables built from raw snapshots.
        outage_quantile: A day is an outage if its city total is below this quantile of all days.
        low_demand_districts: Districts excluded from modelling because of low demand.
        split_date: The first day of the test period.
        period_format: Date pattern for the partition names of date-partitioned tables.
        daily_from: Date from which tables use daily partitions. Set by the snapshot streaming jobs.
        station_buckets: Number of partitions in a new station table. A refresh reads and rewrites
            only the partitions containing its stations, so use about one per million stations.
    """

    systems: tuple[str, ...] = ("quillbike", "brimrad")
    time_zone: str = "Europe/Berlin"
    latitude: float = 52.52
    holidays: Holidays = BERLIN_HOLIDAYS
    home_city_id: int = 0
    outage_quantile: float = 0.02
    low_demand_districts: tuple[str, ...] = ("Farnwick", "Moorlitz", "Quellrand")
    split_date: date = date(2026, 1, 1)
    period_format: str = "yyyy-MM"
    daily_from: date = date.max
    station_buckets: int = 8


DEFAULTS = Settings()

"""Demand analytics and next-day forecasting for bike-sharing networks, built on Spark."""

from spokecast.settings import DEFAULTS, Holidays, Settings

__all__ = ["DEFAULTS", "Holidays", "Settings"]
__version__ = "0.1.0"

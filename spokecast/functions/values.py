"""Column helpers for missing values, clamping and strict JSON parsing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, since NaN propagates through sums and compares greater than every number."""
    return F.expr(f"nanvl({column}, NULL)")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def clamp(column: str, low: float, high: float) -> Column:
    """Clamp a column to the range ``[low, high]``, preserving nulls."""
    value = F.col(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def parse_strict_json(json_col: str, schema: str) -> Column:
    """Parse a JSON column into ``struct<document, whole>``, where ``whole`` is true only for valid JSON.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the input and
    appending a sentinel field forces the parser to consume all of it. Only a single value is valid
    inside both an object and an array, so trailing content cannot be mistaken for part of the wrapper.
    """
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), F.col(json_col), F.lit(",0]"))) == 2
    )
    wrapped = F.concat(F.lit('{"document":'), F.col(json_col), F.lit(',"whole":true}'))
    return F.from_json(
        F.when(is_single_value, wrapped),
        f"document {schema}, whole boolean",
        _STRICT_JSON_OPTIONS,
    )

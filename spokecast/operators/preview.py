"""Preview the first and last rows of a table in a given order, without a full sort."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_preview(
    df: DataFrame,
    order_by: Sequence[str],
    descending: Collection[str] = (),
    head: int = 10,
    tail: int = 5,
) -> DataFrame:
    """Return the first ``head`` and last ``tail`` rows in order, with ``part`` and a one-based ``position``.

    Each task keeps only its own first and last rows. A row that falls in both parts appears twice.

    Args:
        df: The DataFrame to preview.
        order_by: The columns to sort by. Nulls sort lowest, and strings compare by code point.
        descending: The ``order_by`` columns to sort in descending order.
        head: Number of rows to return from the start.
        tail: Number of rows to return from the end.
    """

    def select_part(part: str, count: int, reverse: bool) -> DataFrame:
        sort_keys = [
            F.desc(name) if (name in descending) != reverse else F.asc(name)
            for name in order_by
        ]
        row_number = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
        position = (
            df.agg(F.count("*")).scalar() + 1 - row_number if reverse else row_number
        )
        top_df = df.orderBy(*sort_keys).limit(count)
        return top_df.select(
            F.lit(part).alias("part"),
            position.alias("position"),
            F.struct("*").alias("row"),
        )

    preview_df = select_part("head", head, reverse=False).union(
        select_part("tail", tail, reverse=True)
    )
    return (
        preview_df.orderBy("part", "position")
        .limit(head + tail)
        .select("part", "position", "row.*")
    )

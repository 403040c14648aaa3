"""Reporting for rejected input records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def report_rejects(
    validated_df: DataFrame, key_column: str, record_type: str
) -> dict[str, int]:
    """Log one warning per reject reason in ``problem`` and return the distinct key count for each.

    Reasons come from a fixed set, so the report stays small regardless of how many records are invalid.
    """
    reject_stats = (
        validated_df.groupBy("problem")
        .agg(
            F.count_distinct(F.nvl2("problem", key_column, F.lit(None))),
            F.min(key_column),
        )
        .collect()
    )
    counts = {}
    for reason, count, example_key in reject_stats:
        if reason is not None:
            log.warning(
                "Skipped %d %s: %s (first %s: %s)",
                count,
                record_type,
                reason,
                key_column,
                example_key,
            )
            counts[reason] = count
    return counts

"""Tests for feature drift monitoring: hand-computed examples and shuffle behaviour."""

import pytest
from spokecast.operators.demand import with_local_date
from spokecast.operators.monitoring import MONITORED_COLUMNS, feature_drift
from spokecast.operators.zoning import station_districts
from spokecast.sources.tables import create_df_from_records
from tests.builders import day, make_snapshot, table, values
from tests.compare import assert_same_rows


@pytest.mark.parametrize("range_rows", [1, 1000], ids=["many ranges", "one range"])
def test_drift_uses_wasserstein_distance(spark, range_rows):
    rain_by_city_month = {
        (1, "2025-12"): [0, 0, 4, 4],
        (1, "2026-01"): [2],
        (1, "2026-02"): [0, 4],
        (2, "2026-02"): [1, 9],
    }
    records = [
        dict.fromkeys(MONITORED_COLUMNS, 1.0)
        | {
            "city_id": city,
            "date": day(f"{month}-15"),
            "split": "train" if month < "2026" else "test",
            "rain": amount,
        }
        for (city, month), amounts in rain_by_city_month.items()
        for amount in amounts
    ]
    schema = "city_id bigint, date date, split string, " + ", ".join(
        f"{name} double" for name in MONITORED_COLUMNS
    )
    drift_df = feature_drift(
        create_df_from_records(spark, records, schema), range_rows
    ).filter("feature IN ('dow', 'rain')")
    assert values(
        drift_df,
        "feature",
        "city_id",
        "month(period)",
        "n",
        "n_train",
        "distance",
        "drift",
    ) == [
        ("dow", 1, 1, 1, 4, 0, None),
        ("dow", 1, 2, 2, 4, 0, None),
        ("dow", 2, 2, 2, 0, None, None),
        ("rain", 1, 1, 1, 4, 2, pytest.approx(3**0.5 / 2)),
        ("rain", 1, 2, 2, 4, 0, 0),
        ("rain", 2, 2, 2, 0, None, None),
    ]


def test_small_city_path_shuffles_once_without_explode_and_matches_large_city_path(
    spark, capsys
):
    df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 1L, 2L) AS city_id",
        "date_add(DATE'2025-10-01', int(id DIV 2)) AS date",
        "IF(id < 184, 'train', 'test') AS split",
        *(
            f"pmod(hash(id, {index}), 50) / 7D AS {name}"
            for index, name in enumerate(MONITORED_COLUMNS)
        ),
    )
    single_shuffle_df = feature_drift(df)
    single_shuffle_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "explode" not in plan
    assert_same_rows(feature_drift(df, range_rows=150), single_shuffle_df)

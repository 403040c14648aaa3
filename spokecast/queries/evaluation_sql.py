"""DuckDB SQL equivalents of the evaluation and map layer queries."""

from spokecast.queries.features_sql import MODELLING_ROWS

_ERROR_AGGREGATES = """count(*) AS n,
    sqrt(avg((pred_rel - relative_demand_tomorrow) ** 2)) AS rmse_rel,
    avg(abs(pred_rel - relative_demand_tomorrow)) AS mae_rel,
    CASE WHEN count(*) = 1 THEN NULL
         WHEN count(DISTINCT relative_demand_tomorrow) = 1
             THEN bool_and(pred_rel = relative_demand_tomorrow)::DOUBLE
         ELSE 1 - sum((pred_rel - relative_demand_tomorrow) ** 2)
             / (count(*) * var_pop(relative_demand_tomorrow)) END AS r2_rel,
    sqrt(avg((pred_rel * active_stations - rentals_tomorrow) ** 2)) AS rmse_abs,
    avg(abs(pred_rel * active_stations - rentals_tomorrow)) AS mae_abs"""

_BASELINE_AGGREGATES = """
    sqrt(avg((lag_7d * active_stations - rentals_tomorrow) ** 2)) AS baseline_rmse_abs,
    rmse_abs - baseline_rmse_abs AS rmse_abs_vs_baseline"""

_LOGGED_PREDICTIONS = f"""
SELECT *, issued_rate AS pred_rel, issued_rate * active_stations AS pred_abs
FROM ({MODELLING_ROWS}) JOIN forecast_log USING (city_id, district, date)
WHERE isfinite(issued_rate)
"""

_SCORED_ROWS = f"{_LOGGED_PREDICTIONS} AND run_name = 'tuned'"

NAIVE_BASELINE = f"""
SELECT city_id, {_ERROR_AGGREGATES}
FROM (SELECT *, lag_7d AS pred_rel FROM ({MODELLING_ROWS})) WHERE split = 'test' GROUP BY city_id
"""

FORECAST_SERIES = f"""
WITH tested AS ({_SCORED_ROWS} AND split = 'test')
SELECT city_id, district, date, rentals_tomorrow, pred_rel, pred_abs,
    rmse_abs AS series_rmse, mae_abs AS series_mae
FROM tested JOIN (SELECT city_id, district, {_ERROR_AGGREGATES} FROM tested GROUP BY city_id, district)
    USING (city_id, district)
"""

DISTRICT_SCORECARD = f"""
SELECT * EXCLUDE (mae_rel),
    row_number() OVER (PARTITION BY city_id ORDER BY rmse_abs DESC, district)::INT AS place
FROM (SELECT city_id, district, {_ERROR_AGGREGATES}, {_BASELINE_AGGREGATES}
      FROM ({_SCORED_ROWS} AND split = 'test') GROUP BY city_id, district)
"""

HEADLINE_METRICS = f"""
WITH scored AS ({_SCORED_ROWS})
SELECT city_id, districts, coalesce(n, 0) AS n_test, rmse_abs, mae_abs, r2_rel,
    baseline_rmse_abs, rmse_abs_vs_baseline
FROM (SELECT city_id, count(DISTINCT district) AS districts FROM scored GROUP BY city_id)
LEFT JOIN (SELECT city_id, {_ERROR_AGGREGATES}, {_BASELINE_AGGREGATES}
           FROM scored WHERE split = 'test' GROUP BY city_id) USING (city_id)
"""

RUN_COMPARISON = f"""
WITH in_both AS (
    {_LOGGED_PREDICTIONS} AND split = 'test' AND run_name IN ('default', 'tuned')
    QUALIFY count(*) OVER (PARTITION BY city_id, district, date) = 2)
SELECT run_name, {_ERROR_AGGREGATES}
FROM (SELECT * FROM in_both
      UNION ALL
      SELECT * REPLACE ('baseline' AS run_name, lag_7d AS pred_rel)
      FROM in_both WHERE run_name = 'tuned')
GROUP BY run_name
"""

DISTRICT_OUTLINES = """
WITH documents AS (
    SELECT city_id, json_extract(IF(json_valid(geojson), geojson, NULL), '$.features[*]') AS features
    FROM city_maps),
areas AS (
    SELECT city_id, zone_index, feature ->> '$.properties.name' AS district,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN json_array(feature -> '$.geometry.coordinates')
            WHEN 'MultiPolygon' THEN feature -> '$.geometry.coordinates'
        END::DOUBLE[][][][] AS members
    FROM (SELECT city_id, unnest(features) AS feature,
              (generate_subscripts(features, 1) - 1)::INT AS zone_index FROM documents))
SELECT city_id, zone_index, district, len(members)::INT AS polygons,
    [[{'x': point[1], 'y': point[2]} FOR point IN ring] FOR ring IN flatten(members)] AS rings,
    list_min([point[1] FOR point IN flatten(flatten(members))]) AS min_x,
    list_min([point[2] FOR point IN flatten(flatten(members))]) AS min_y,
    list_max([point[1] FOR point IN flatten(flatten(members))]) AS max_x,
    list_max([point[2] FOR point IN flatten(flatten(members))]) AS max_y
FROM areas WHERE members IS NOT NULL
"""

DISTRICT_MAP_LAYER = f"""
WITH scorecard AS ({DISTRICT_SCORECARD})
SELECT city_id, zone_index, district, r2_rel AS metric, metric_min, metric_max, rings
FROM scorecard
JOIN (SELECT city_id, min(r2_rel) AS metric_min, max(r2_rel) AS metric_max
      FROM scorecard GROUP BY city_id) USING (city_id)
JOIN ({DISTRICT_OUTLINES}) USING (city_id, district)
"""

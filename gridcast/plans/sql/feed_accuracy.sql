-- Accuracy of each forecast feed against its actual over rows where both are present.
WITH p AS (
  SELECT series_id, 'wind' AS actual, wind AS a, wind_forecast AS f FROM market_panel
  UNION ALL SELECT series_id, 'solar', solar, solar_forecast FROM market_panel
  UNION ALL SELECT series_id, 'consumption', consumption, consumption_forecast FROM market_panel
)
SELECT series_id, actual, count(*) AS n,
       sqrt(avg((f - a) * (f - a))) AS rmse, avg(abs(f - a)) AS mae,
       100 * avg(CASE WHEN a <> 0 THEN abs(f - a) / abs(a) END) AS mape,
       avg(a) AS mean_actual, avg(f) AS mean_forecast,
       CASE WHEN var_pop(a) > 0 AND var_pop(f) > 0 THEN corr(a, f) END AS corr
FROM p WHERE isfinite(a) AND isfinite(f)
GROUP BY ALL

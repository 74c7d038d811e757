-- Accuracy of forecasting h hours ahead with the price (-h mod 24) hours before the origin.
WITH b AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM market_panel GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b),
p AS (SELECT series_id, ts, max(CASE WHEN isfinite(price_eur_per_mwh) THEN price_eur_per_mwh END) AS x FROM market_panel GROUP BY ALL),
r AS (SELECT g.series_id, g.ts, p.x FROM g LEFT JOIN p USING (series_id, ts)),
f AS (
  SELECT series_id, 14 AS horizon, lag(x, 10) OVER w AS predicted, lead(x, 14) OVER w AS actual FROM r WINDOW w AS (PARTITION BY series_id ORDER BY ts)
  UNION ALL
  SELECT series_id, 24, x, lead(x, 24) OVER w FROM r WINDOW w AS (PARTITION BY series_id ORDER BY ts)
  UNION ALL
  SELECT series_id, 38, lag(x, 10) OVER w, lead(x, 38) OVER w FROM r WINDOW w AS (PARTITION BY series_id ORDER BY ts)
),
e AS (SELECT *, abs(predicted - actual) AS err FROM f WHERE predicted IS NOT NULL AND actual IS NOT NULL)
SELECT series_id, horizon, count(*) AS n, avg(err) AS mae, sqrt(avg(err * err)) AS rmse,
       100 * avg(2 * err / (abs(actual) + abs(predicted) + 1e-10)) AS smape,
       100 * sum(err * abs(actual) / (abs(actual) + 1e-10)) / (sum(abs(actual)) + 1e-10) AS wmape,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum(err * err) / (var_pop(actual) * count(*)) END AS r2,
       avg(actual) AS mean_actual, avg(predicted) AS mean_predicted
FROM e GROUP BY ALL

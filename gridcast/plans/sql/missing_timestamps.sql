-- Instants on each series' hourly grid where a measure is null or NaN, or the hour is absent.
WITH bounds AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM market_panel GROUP BY ALL),
hours AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds),
grid AS (
    SELECT series_id, ts,
           unnest(['wind', 'solar', 'consumption', 'coal', 'wind_forecast', 'solar_forecast', 'consumption_forecast', 'price_eur_per_mwh']) AS "column"
    FROM hours
),
long AS (
    SELECT series_id, ts, "column", v
    FROM market_panel
    UNPIVOT INCLUDE NULLS (v FOR "column" IN (wind, solar, consumption, coal, wind_forecast, solar_forecast, consumption_forecast, price_eur_per_mwh))
)
SELECT g.series_id, g."column", g.ts, l.series_id IS NULL AS absent
FROM grid g
LEFT JOIN long l ON l.series_id = g.series_id AND l.ts = g.ts AND l."column" = g."column"
WHERE l.series_id IS NULL OR l.v IS NULL OR isnan(l.v)

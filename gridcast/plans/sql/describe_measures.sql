-- Count, mean, sample deviation, minimum, interpolated quartiles and maximum of the present values of each measure.
WITH long AS (
    SELECT series_id, "column", v
    FROM market_panel
    UNPIVOT INCLUDE NULLS (v FOR "column" IN (wind, solar, consumption, coal, wind_forecast, solar_forecast, consumption_forecast, price_eur_per_mwh))
), present AS (
    SELECT series_id, "column", CASE WHEN isfinite(v) THEN v END AS v FROM long
)
SELECT series_id, "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM present
GROUP BY ALL

WITH r AS (
  SELECT DISTINCT area, type, validfrom, capacity, lastupdate, k, date_trunc('hour', validfrom) + to_hours(k) AS origin
  FROM generation_readings, (SELECT unnest([1, 2, 3, 6, 12, 24, 48, 168]) AS k) WHERE type IN (1, 2, 8)
), last AS (
  SELECT area, type, validfrom, k, max(lastupdate) AS lastupdate FROM r WHERE lastupdate <= origin GROUP BY ALL
), instants AS (
  SELECT area, type, validfrom, k, origin, avg(capacity) FILTER (isfinite(capacity)) AS kw
  FROM r JOIN last USING (area, type, validfrom, k, lastupdate) GROUP BY ALL
), hourly AS (
  SELECT area, type, k, origin, avg(kw) / 1000 AS mw FROM instants GROUP BY ALL
), origins AS (
  SELECT DISTINCT area, date_trunc('hour', validfrom) AS origin FROM generation_readings WHERE type IN (1, 2, 8)
)
SELECT area, origin,
  max(mw) FILTER (type = 1 AND k = 1) AS wind_lag_1h,
  max(mw) FILTER (type = 1 AND k = 2) AS wind_lag_2h,
  max(mw) FILTER (type = 1 AND k = 3) AS wind_lag_3h,
  max(mw) FILTER (type = 1 AND k = 6) AS wind_lag_6h,
  max(mw) FILTER (type = 1 AND k = 12) AS wind_lag_12h,
  max(mw) FILTER (type = 1 AND k = 24) AS wind_lag_24h,
  max(mw) FILTER (type = 1 AND k = 48) AS wind_lag_48h,
  max(mw) FILTER (type = 1 AND k = 168) AS wind_lag_168h,
  max(mw) FILTER (type = 2 AND k = 1) AS solar_lag_1h,
  max(mw) FILTER (type = 2 AND k = 2) AS solar_lag_2h,
  max(mw) FILTER (type = 2 AND k = 3) AS solar_lag_3h,
  max(mw) FILTER (type = 2 AND k = 6) AS solar_lag_6h,
  max(mw) FILTER (type = 2 AND k = 12) AS solar_lag_12h,
  max(mw) FILTER (type = 2 AND k = 24) AS solar_lag_24h,
  max(mw) FILTER (type = 2 AND k = 48) AS solar_lag_48h,
  max(mw) FILTER (type = 2 AND k = 168) AS solar_lag_168h,
  max(mw) FILTER (type = 8 AND k = 1) AS coal_lag_1h,
  max(mw) FILTER (type = 8 AND k = 2) AS coal_lag_2h,
  max(mw) FILTER (type = 8 AND k = 3) AS coal_lag_3h,
  max(mw) FILTER (type = 8 AND k = 6) AS coal_lag_6h,
  max(mw) FILTER (type = 8 AND k = 12) AS coal_lag_12h,
  max(mw) FILTER (type = 8 AND k = 24) AS coal_lag_24h,
  max(mw) FILTER (type = 8 AND k = 48) AS coal_lag_48h,
  max(mw) FILTER (type = 8 AND k = 168) AS coal_lag_168h
FROM origins LEFT JOIN hourly USING (area, origin) GROUP BY ALL

-- Hourly wind, solar and coal in MW: latest lastupdate per (area, type, validfrom), mean of its capacities.
WITH u AS (
  SELECT area, type, validfrom, lastupdate, avg(CASE WHEN isfinite(capacity) THEN capacity END) AS cap
  FROM generation_readings WHERE type IN (1, 2, 8) GROUP BY ALL
),
l AS (SELECT *, max(lastupdate) OVER (PARTITION BY area, type, validfrom) AS mx FROM u)
SELECT area, date_trunc('hour', validfrom) AS ts,
       avg(CASE WHEN type = 1 THEN cap END) / 1000 AS wind,
       avg(CASE WHEN type = 2 THEN cap END) / 1000 AS solar,
       avg(CASE WHEN type = 8 THEN cap END) / 1000 AS coal
FROM l WHERE lastupdate = mx GROUP BY ALL

WITH r AS (
  SELECT DISTINCT *, date_trunc('day', validfrom - INTERVAL 12 HOUR) + INTERVAL 36 HOUR AS origin
  FROM generation_readings WHERE type IN (1, 2, 8)
), last AS (
  SELECT area, type, validfrom, max(lastupdate) AS final_at, max(lastupdate) FILTER (lastupdate <= origin) AS known_at
  FROM r GROUP BY ALL
), instants AS (
  SELECT area, type, validfrom, origin, known_at,
    avg(capacity) FILTER (lastupdate = final_at AND isfinite(capacity)) AS final_kw,
    avg(capacity) FILTER (lastupdate = known_at AND isfinite(capacity)) AS known_kw
  FROM r JOIN last USING (area, type, validfrom) GROUP BY ALL
)
SELECT area, type, origin, count(*) AS n_final, count(known_at) AS n_known,
  avg(final_kw) / 1000 AS final_mw, avg(known_kw) / 1000 AS known_mw
FROM instants GROUP BY ALL

-- Stamps parsed to instants (offset or Z form), one row per (area, ts) with the largest finite price.
WITH p AS (
  SELECT area,
         coalesce(try_strptime(trim(stamp), '%Y-%m-%d %H:%M:%S%z'), try_strptime(trim(stamp), '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC') AS ts,
         CASE WHEN isfinite(price_eur_per_mwh) THEN price_eur_per_mwh END AS price
  FROM price_quotes
)
SELECT area, ts, ts AT TIME ZONE 'Europe/Amsterdam' AS local_ts,
       CAST(hour(ts AT TIME ZONE 'Europe/Amsterdam') AS INTEGER) AS local_hour, max(price) AS price_eur_per_mwh
FROM p WHERE ts IS NOT NULL GROUP BY area, ts

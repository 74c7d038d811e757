-- Price 1 to 38 hours later on the regular hourly grid.
WITH b AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM market_panel GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b),
p AS (SELECT series_id, ts, max(CASE WHEN isfinite(price_eur_per_mwh) THEN price_eur_per_mwh END) AS x FROM market_panel GROUP BY ALL),
r AS (SELECT g.series_id, g.ts, p.x FROM g LEFT JOIN p USING (series_id, ts))
SELECT series_id, ts
  , lead(x, 1) OVER (PARTITION BY series_id ORDER BY ts) AS target_t1
  , lead(x, 2) OVER (PARTITION BY series_id ORDER BY ts) AS target_t2
  , lead(x, 3) OVER (PARTITION BY series_id ORDER BY ts) AS target_t3
  , lead(x, 4) OVER (PARTITION BY series_id ORDER BY ts) AS target_t4
  , lead(x, 5) OVER (PARTITION BY series_id ORDER BY ts) AS target_t5
  , lead(x, 6) OVER (PARTITION BY series_id ORDER BY ts) AS target_t6
  , lead(x, 7) OVER (PARTITION BY series_id ORDER BY ts) AS target_t7
  , lead(x, 8) OVER (PARTITION BY series_id ORDER BY ts) AS target_t8
  , lead(x, 9) OVER (PARTITION BY series_id ORDER BY ts) AS target_t9
  , lead(x, 10) OVER (PARTITION BY series_id ORDER BY ts) AS target_t10
  , lead(x, 11) OVER (PARTITION BY series_id ORDER BY ts) AS target_t11
  , lead(x, 12) OVER (PARTITION BY series_id ORDER BY ts) AS target_t12
  , lead(x, 13) OVER (PARTITION BY series_id ORDER BY ts) AS target_t13
  , lead(x, 14) OVER (PARTITION BY series_id ORDER BY ts) AS target_t14
  , lead(x, 15) OVER (PARTITION BY series_id ORDER BY ts) AS target_t15
  , lead(x, 16) OVER (PARTITION BY series_id ORDER BY ts) AS target_t16
  , lead(x, 17) OVER (PARTITION BY series_id ORDER BY ts) AS target_t17
  , lead(x, 18) OVER (PARTITION BY series_id ORDER BY ts) AS target_t18
  , lead(x, 19) OVER (PARTITION BY series_id ORDER BY ts) AS target_t19
  , lead(x, 20) OVER (PARTITION BY series_id ORDER BY ts) AS target_t20
  , lead(x, 21) OVER (PARTITION BY series_id ORDER BY ts) AS target_t21
  , lead(x, 22) OVER (PARTITION BY series_id ORDER BY ts) AS target_t22
  , lead(x, 23) OVER (PARTITION BY series_id ORDER BY ts) AS target_t23
  , lead(x, 24) OVER (PARTITION BY series_id ORDER BY ts) AS target_t24
  , lead(x, 25) OVER (PARTITION BY series_id ORDER BY ts) AS target_t25
  , lead(x, 26) OVER (PARTITION BY series_id ORDER BY ts) AS target_t26
  , lead(x, 27) OVER (PARTITION BY series_id ORDER BY ts) AS target_t27
  , lead(x, 28) OVER (PARTITION BY series_id ORDER BY ts) AS target_t28
  , lead(x, 29) OVER (PARTITION BY series_id ORDER BY ts) AS target_t29
  , lead(x, 30) OVER (PARTITION BY series_id ORDER BY ts) AS target_t30
  , lead(x, 31) OVER (PARTITION BY series_id ORDER BY ts) AS target_t31
  , lead(x, 32) OVER (PARTITION BY series_id ORDER BY ts) AS target_t32
  , lead(x, 33) OVER (PARTITION BY series_id ORDER BY ts) AS target_t33
  , lead(x, 34) OVER (PARTITION BY series_id ORDER BY ts) AS target_t34
  , lead(x, 35) OVER (PARTITION BY series_id ORDER BY ts) AS target_t35
  , lead(x, 36) OVER (PARTITION BY series_id ORDER BY ts) AS target_t36
  , lead(x, 37) OVER (PARTITION BY series_id ORDER BY ts) AS target_t37
  , lead(x, 38) OVER (PARTITION BY series_id ORDER BY ts) AS target_t38
FROM r

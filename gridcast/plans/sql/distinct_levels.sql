-- Distinct present coal levels per series, their range and the first ten steps between consecutive levels.
WITH levels AS (
    SELECT DISTINCT series_id, coal AS v FROM market_panel WHERE isfinite(coal)
), steps AS (
    SELECT series_id, v, v - lag(v) OVER (PARTITION BY series_id ORDER BY v) AS step FROM levels
)
SELECT series_id, count(*) AS n_distinct, min(v) AS min, max(v) AS max,
       list(step ORDER BY v) FILTER (WHERE step IS NOT NULL)[1:10] AS steps
FROM steps
GROUP BY ALL

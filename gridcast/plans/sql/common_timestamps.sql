-- Instants where both load and load_forecast have a non-NULL latest value.
WITH l AS (
  SELECT area, feed, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY area, feed, ts ORDER BY seq DESC) AS r FROM feed_extracts)
  WHERE r = 1 AND feed IN ('load', 'load_forecast')
)
SELECT area, ts, max(CASE WHEN feed = 'load' THEN value END) AS load, max(CASE WHEN feed = 'load_forecast' THEN value END) AS load_forecast
FROM l WHERE value IS NOT NULL GROUP BY ALL
HAVING max(CASE WHEN feed = 'load' THEN value END) IS NOT NULL AND max(CASE WHEN feed = 'load_forecast' THEN value END) IS NOT NULL

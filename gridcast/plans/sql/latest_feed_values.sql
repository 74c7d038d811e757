-- The highest-seq row per (area, feed, ts), its value even when NULL; NaN counts as NULL.
SELECT area, feed, ts, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM (SELECT *, row_number() OVER (PARTITION BY area, feed, ts ORDER BY seq DESC) AS r FROM feed_extracts)
WHERE r = 1

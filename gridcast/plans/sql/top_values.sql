-- The ten most frequent present coal values per series, ties by smaller value.
SELECT series_id, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT series_id, value, n, row_number() OVER (PARTITION BY series_id ORDER BY n DESC, value) AS rank
  FROM (SELECT series_id, coal AS value, count(*) AS n FROM market_panel WHERE isfinite(coal) GROUP BY ALL))
WHERE rank <= 10

-- Per series and measure: rows, missing (NULL or NaN) and infinite counts, ranked by missing count.
WITH c AS (
  SELECT series_id, 'wind' AS "column", count(*) AS n_rows, count_if(wind IS NULL OR isnan(wind)) AS n_missing, count_if(isinf(wind)) AS n_infinite FROM market_panel GROUP BY 1
  UNION ALL
  SELECT series_id, 'solar' AS "column", count(*) AS n_rows, count_if(solar IS NULL OR isnan(solar)) AS n_missing, count_if(isinf(solar)) AS n_infinite FROM market_panel GROUP BY 1
  UNION ALL
  SELECT series_id, 'consumption' AS "column", count(*) AS n_rows, count_if(consumption IS NULL OR isnan(consumption)) AS n_missing, count_if(isinf(consumption)) AS n_infinite FROM market_panel GROUP BY 1
  UNION ALL
  SELECT series_id, 'coal' AS "column", count(*) AS n_rows, count_if(coal IS NULL OR isnan(coal)) AS n_missing, count_if(isinf(coal)) AS n_infinite FROM market_panel GROUP BY 1
  UNION ALL
  SELECT series_id, 'wind_forecast' AS "column", count(*) AS n_rows, count_if(wind_forecast IS NULL OR isnan(wind_forecast)) AS n_missing, count_if(isinf(wind_forecast)) AS n_infinite FROM market_panel GROUP BY 1
  UNION ALL
  SELECT series_id, 'solar_forecast' AS "column", count(*) AS n_rows, count_if(solar_forecast IS NULL OR isnan(solar_forecast)) AS n_missing, count_if(isinf(solar_forecast)) AS n_infinite FROM market_panel GROUP BY 1
  UNION ALL
  SELECT series_id, 'consumption_forecast' AS "column", count(*) AS n_rows, count_if(consumption_forecast IS NULL OR isnan(consumption_forecast)) AS n_missing, count_if(isinf(consumption_forecast)) AS n_infinite FROM market_panel GROUP BY 1
  UNION ALL
  SELECT series_id, 'price_eur_per_mwh' AS "column", count(*) AS n_rows, count_if(price_eur_per_mwh IS NULL OR isnan(price_eur_per_mwh)) AS n_missing, count_if(isinf(price_eur_per_mwh)) AS n_infinite FROM market_panel GROUP BY 1
)
SELECT series_id, "column", n_rows, n_missing, 100.0 * n_missing / n_rows AS pct_missing, n_infinite,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY n_missing DESC, "column") AS INTEGER) AS rank
FROM c

-- Values outside fixed physical ranges blanked; NaN and infinities become NULL.
SELECT series_id, ts,
  CASE WHEN isfinite(wind) AND wind BETWEEN 0 AND 6000 THEN wind END AS wind,
  CASE WHEN isfinite(solar) AND solar BETWEEN 0 AND 6000 THEN solar END AS solar,
  CASE WHEN isfinite(consumption) AND consumption BETWEEN 0 AND 25000 THEN consumption END AS consumption,
  CASE WHEN isfinite(coal) AND coal BETWEEN 600 AND 700 THEN coal END AS coal,
  CASE WHEN isfinite(wind_forecast) THEN wind_forecast END AS wind_forecast,
  CASE WHEN isfinite(solar_forecast) THEN solar_forecast END AS solar_forecast,
  CASE WHEN isfinite(consumption_forecast) THEN consumption_forecast END AS consumption_forecast,
  CASE WHEN isfinite(price_eur_per_mwh) AND price_eur_per_mwh BETWEEN 0 AND 300 THEN price_eur_per_mwh END AS price_eur_per_mwh
FROM market_panel

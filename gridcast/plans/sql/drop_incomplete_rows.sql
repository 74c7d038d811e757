-- Panel rows whose eight measures are all present and finite.
SELECT * FROM market_panel WHERE
  wind IS NOT NULL AND isfinite(wind)
  AND
  solar IS NOT NULL AND isfinite(solar)
  AND
  consumption IS NOT NULL AND isfinite(consumption)
  AND
  coal IS NOT NULL AND isfinite(coal)
  AND
  wind_forecast IS NOT NULL AND isfinite(wind_forecast)
  AND
  solar_forecast IS NOT NULL AND isfinite(solar_forecast)
  AND
  consumption_forecast IS NOT NULL AND isfinite(consumption_forecast)
  AND
  price_eur_per_mwh IS NOT NULL AND isfinite(price_eur_per_mwh)

-- Rows of series with at least 100 present prices.
SELECT series_id, ts, price_eur_per_mwh FROM market_panel
WHERE series_id IN (SELECT series_id FROM market_panel WHERE isfinite(price_eur_per_mwh) GROUP BY 1 HAVING count(*) >= 100)

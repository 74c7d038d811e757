-- Price floored at zero; NULL, NaN and infinities NULL.
SELECT series_id, ts,
  CASE WHEN NOT isfinite(price_eur_per_mwh) THEN NULL
       WHEN price_eur_per_mwh < 0 THEN 0.0 ELSE price_eur_per_mwh END AS price_eur_per_mwh
FROM market_panel

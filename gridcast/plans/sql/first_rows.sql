SELECT * FROM market_panel
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts) <= 5

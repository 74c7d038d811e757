-- Local calendar fields of each distinct (series_id, ts), local time in Europe/Amsterdam.
SELECT series_id, ts,
       CAST(hour(loc) AS INTEGER) AS hour,
       CAST(isodow(loc) - 1 AS INTEGER) AS day_of_week,
       CAST(day(loc) AS INTEGER) AS day_of_month,
       CAST(month(loc) AS INTEGER) AS month,
       CAST(quarter(loc) AS INTEGER) AS quarter,
       CAST(year(loc) AS INTEGER) AS year,
       CAST(weekofyear(loc) AS INTEGER) AS week_of_year
FROM (SELECT DISTINCT series_id, ts, ts AT TIME ZONE 'Europe/Amsterdam' AS loc FROM market_panel)

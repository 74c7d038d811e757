-- Part-of-day and weekend flags from the local hour and weekday (Europe/Amsterdam).
SELECT series_id, ts,
       h >= 6 AND h < 12 AS is_morning,
       h >= 12 AND h < 18 AS is_afternoon,
       h >= 18 AND h < 22 AS is_evening,
       NOT (h >= 6 AND h < 22) AS is_night,
       d >= 6 AS is_weekend
FROM (SELECT DISTINCT series_id, ts,
             hour(ts AT TIME ZONE 'Europe/Amsterdam') AS h,
             isodow(ts AT TIME ZONE 'Europe/Amsterdam') AS d
      FROM market_panel)

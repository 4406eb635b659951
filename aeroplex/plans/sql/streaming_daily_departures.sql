-- Final departures per origin and calendar flight date, late rows included.
WITH f AS (SELECT * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  AND (Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND DayofMonth >= 1 AND DayofMonth <=
     CASE WHEN Month = 2 THEN CASE WHEN (Year % 4 = 0 AND Year % 100 <> 0) OR Year % 400 = 0 THEN 29 ELSE 28 END
          WHEN Month IN (4, 6, 9, 11) THEN 30 ELSE 31 END) IS TRUE)
SELECT Origin AS origin, make_date(Year, Month, DayofMonth) AS flight_date, count(*) AS departures
FROM f GROUP BY 1, 2

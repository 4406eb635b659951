WITH f AS (SELECT *,
  (Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND DayofMonth >= 1 AND DayofMonth <=
     CASE WHEN Month = 2 THEN CASE WHEN (Year % 4 = 0 AND Year % 100 <> 0) OR Year % 400 = 0 THEN 29 ELSE 28 END
          WHEN Month IN (4, 6, 9, 11) THEN 30 ELSE 31 END) IS TRUE AS ok_date
  FROM ontime_flights),
known AS (SELECT DISTINCT iata FROM airport_master WHERE iata IS NOT NULL),
g AS (SELECT count(*) AS n FROM ontime_flights GROUP BY Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay)
SELECT 'null_endpoint' AS rule, count(*) FILTER (WHERE Origin IS NULL OR Dest IS NULL) AS rows FROM f
UNION ALL SELECT 'self_loop', count(*) FILTER (WHERE Origin = Dest) FROM f
UNION ALL SELECT 'unknown_code', count(*) FILTER (WHERE (Origin IS NOT NULL AND Origin NOT IN (SELECT iata FROM known))
                                              OR (Dest IS NOT NULL AND Dest NOT IN (SELECT iata FROM known))) FROM f
UNION ALL SELECT 'blank_distance', count(*) FILTER (WHERE Distance IS NULL OR Distance = '') FROM f
UNION ALL SELECT 'bad_distance', count(*) FILTER (WHERE Distance <> '' AND NOT regexp_full_match(Distance, '-?[0-9]+')) FROM f
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE NOT ok_date) FROM f
UNION ALL SELECT 'weekday_mismatch', count(*) FILTER (WHERE ok_date AND DayOfWeek IS NOT NULL
                                                  AND DayOfWeek <> isodow(make_date(Year, Month, DayofMonth))) FROM f
UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0) FROM g

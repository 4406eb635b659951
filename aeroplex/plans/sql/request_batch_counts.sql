WITH ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
), ok AS (SELECT * FROM route_requests WHERE command = 'triplets'
  AND year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND state IS NOT NULL AND distance IS NOT NULL
  AND (year = '' OR regexp_full_match(year, '-?[0-9]+')) AND (month = '' OR regexp_full_match(month, '-?[0-9]+'))
  AND (day_of_month = '' OR regexp_full_match(day_of_month, '-?[0-9]+')) AND (day_of_week = '' OR regexp_full_match(day_of_week, '-?[0-9]+'))
  AND (distance = '' OR regexp_full_match(distance, '-?[0-9]+'))), f AS (SELECT e.*, CASE WHEN a.iata IS NULL THEN '' ELSE a.state END AS ss, CASE WHEN b.iata IS NULL THEN '' ELSE b.state END AS ds,
                CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.latitude END AS la1, CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.longitude END AS lo1,
                CASE WHEN b.iata IS NULL THEN 0.0 ELSE b.latitude END AS la2, CASE WHEN b.iata IS NULL THEN 0.0 ELSE b.longitude END AS lo2
  FROM (SELECT * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL) e
  LEFT JOIN ap a ON e.Origin = a.iata LEFT JOIN ap b ON e.Dest = b.iata)
SELECT r.request_id, count(f.Origin) AS matched_flights FROM ok r LEFT JOIN f ON (r.year = '' OR f.Year = CAST(r.year AS HUGEINT)) AND (r.month = '' OR f.Month = CAST(r.month AS HUGEINT))
  AND (r.day_of_month = '' OR f.DayofMonth = CAST(r.day_of_month AS HUGEINT)) AND (r.day_of_week = '' OR f.DayOfWeek = CAST(r.day_of_week AS HUGEINT))
  AND (r.state = 'ALL' OR f.ss = r.state OR f.ds = r.state)
  AND (r.distance = '' OR f.Distance IS NULL OR f.Distance = ''
       OR (regexp_full_match(f.Distance, '-?[0-9]+') AND CAST(f.Distance AS HUGEINT) > CAST(r.distance AS HUGEINT))) GROUP BY r.request_id

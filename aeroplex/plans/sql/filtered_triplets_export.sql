-- Kept flights (no filter is set, so all) with both airport records.
WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
), k AS (SELECT * FROM e)
SELECT CASE WHEN a.iata IS NULL THEN '' ELSE a.iata END AS src_iata, CASE WHEN a.iata IS NULL THEN '' ELSE a.airport END AS src_airport, CASE WHEN a.iata IS NULL THEN '' ELSE a.city END AS src_city, CASE WHEN a.iata IS NULL THEN '' ELSE a.state END AS src_state, CASE WHEN a.iata IS NULL THEN '' ELSE a.country END AS src_country, CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.latitude END AS src_latitude, CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.longitude END AS src_longitude, CASE WHEN b.iata IS NULL THEN '' ELSE b.iata END AS dest_iata, CASE WHEN b.iata IS NULL THEN '' ELSE b.airport END AS dest_airport, CASE WHEN b.iata IS NULL THEN '' ELSE b.city END AS dest_city, CASE WHEN b.iata IS NULL THEN '' ELSE b.state END AS dest_state, CASE WHEN b.iata IS NULL THEN '' ELSE b.country END AS dest_country, CASE WHEN b.iata IS NULL THEN 0.0 ELSE b.latitude END AS dest_latitude, CASE WHEN b.iata IS NULL THEN 0.0 ELSE b.longitude END AS dest_longitude,
       Year AS year, Month AS month, DayofMonth AS day_of_month, DayOfWeek AS day_of_week,
       UniqueCarrier AS unique_carrier, Origin AS origin, Dest AS dest, Distance AS distance
FROM k LEFT JOIN ap a ON k.src = a.iata LEFT JOIN ap b ON k.dst = b.iata

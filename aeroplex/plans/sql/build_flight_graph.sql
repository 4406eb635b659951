-- Vertices with their airport record (blank default for unlisted codes).
WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id, CASE WHEN ap.iata IS NULL THEN '' ELSE ap.iata END AS iata,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.airport END AS airport,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.city END AS city,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.state END AS state,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.country END AS country,
       CASE WHEN ap.iata IS NULL THEN 0.0 ELSE ap.latitude END AS latitude,
       CASE WHEN ap.iata IS NULL THEN 0.0 ELSE ap.longitude END AS longitude FROM v LEFT JOIN ap ON v.id = ap.iata

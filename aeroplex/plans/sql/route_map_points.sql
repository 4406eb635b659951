WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
), k AS (SELECT * FROM e),
v AS (SELECT src AS id FROM k UNION SELECT dst FROM k),
q AS (SELECT v.id, CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.latitude END AS lat, CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.longitude END AS lon
      FROM v LEFT JOIN ap a ON v.id = a.iata)
SELECT id, abs(lon - (-128.1780)) / ((-64.4999) - (-128.1780)) * 900 AS x, abs(lat - 50.6381) / (50.6381 - 22.6597) * 400 AS y FROM q

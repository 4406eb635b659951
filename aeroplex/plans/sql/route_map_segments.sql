WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
), k AS (SELECT * FROM e),
r AS (SELECT src, dst, count(*) AS flights FROM k GROUP BY src, dst),
q AS (SELECT r.*, CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.latitude END AS la1, CASE WHEN a.iata IS NULL THEN 0.0 ELSE a.longitude END AS lo1,
             CASE WHEN b.iata IS NULL THEN 0.0 ELSE b.latitude END AS la2, CASE WHEN b.iata IS NULL THEN 0.0 ELSE b.longitude END AS lo2
      FROM r LEFT JOIN ap a ON r.src = a.iata LEFT JOIN ap b ON r.dst = b.iata)
SELECT src, dst, flights,
       abs(lo1 - (-128.1780)) / ((-64.4999) - (-128.1780)) * 900 AS x1, abs(la1 - 50.6381) / (50.6381 - 22.6597) * 400 AS y1,
       abs(lo2 - (-128.1780)) / ((-64.4999) - (-128.1780)) * 900 AS x2, abs(la2 - 50.6381) / (50.6381 - 22.6597) * 400 AS y2
FROM q

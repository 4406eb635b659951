-- Delta-propagation PageRank (tolerance 0.001, reset 0.15), not rescaled.
WITH RECURSIVE e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
), r AS (SELECT src, dst, count(*) AS n FROM e GROUP BY 1, 2),
w AS (SELECT src, dst, n / sum(n) OVER (PARTITION BY src) AS w FROM r),
vv AS (SELECT src AS id FROM r UNION SELECT dst FROM r),
p(step, id, delta) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM vv
  UNION ALL
  SELECT p.step + 1, w.dst, 0.85 * sum(p.delta * w.w)
  FROM p JOIN w ON p.id = w.src
  WHERE p.delta > 0.001
  GROUP BY p.step, w.dst
),
pr AS (SELECT id, sum(delta) AS value FROM p GROUP BY id),
v AS (SELECT id, value FROM pr)
SELECT row_number() OVER (ORDER BY value DESC, v.id ASC) AS position, v.id, CASE WHEN ap.iata IS NULL THEN '' ELSE ap.iata END AS iata,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.airport END AS airport,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.city END AS city,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.state END AS state,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.country END AS country,
       CASE WHEN ap.iata IS NULL THEN 0.0 ELSE ap.latitude END AS latitude,
       CASE WHEN ap.iata IS NULL THEN 0.0 ELSE ap.longitude END AS longitude, value
FROM v LEFT JOIN ap ON v.id = ap.iata

-- Triangles through each vertex in the undirected simple graph.
WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id),
v AS (SELECT w.id, coalesce(c.n, 0) AS value FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) w LEFT JOIN c ON w.id = c.id)
SELECT row_number() OVER (ORDER BY value DESC, v.id ASC) AS position, v.id, CASE WHEN ap.iata IS NULL THEN '' ELSE ap.iata END AS iata,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.airport END AS airport,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.city END AS city,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.state END AS state,
       CASE WHEN ap.iata IS NULL THEN '' ELSE ap.country END AS country,
       CASE WHEN ap.iata IS NULL THEN 0.0 ELSE ap.latitude END AS latitude,
       CASE WHEN ap.iata IS NULL THEN 0.0 ELSE ap.longitude END AS longitude, CAST(value AS BIGINT) AS value
FROM v LEFT JOIN ap ON v.id = ap.iata

-- Breadth-first hops from the busiest airport (highest degree, ties by code).
WITH RECURSIVE e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id),
s AS (SELECT id FROM d ORDER BY degree DESC, id ASC LIMIT 1),
l AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
b(id, hops) AS (
  SELECT id, 0 FROM s
  UNION
  SELECT l.dst, b.hops + 1 FROM b JOIN l ON b.id = l.src WHERE b.hops < (SELECT count(*) FROM d))
SELECT id, CAST(min(hops) AS BIGINT) AS hops FROM b GROUP BY id

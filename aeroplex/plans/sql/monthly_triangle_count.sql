WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), m AS (SELECT Year AS year, Month AS month, src, dst FROM e WHERE Year IS NOT NULL AND Month IS NOT NULL),
u AS (SELECT DISTINCT year, month, least(src, dst) AS a, greatest(src, dst) AS b FROM m WHERE src <> dst),
t AS (SELECT x.year, x.month, x.a AS p, x.b AS q, y.b AS r FROM u x
      JOIN u y ON x.year = y.year AND x.month = y.month AND x.b = y.a
      JOIN u z ON z.year = x.year AND z.month = x.month AND z.a = x.a AND z.b = y.b),
c AS (SELECT year, month, id, count(*) AS n FROM (SELECT year, month, p AS id FROM t UNION ALL SELECT year, month, q FROM t
      UNION ALL SELECT year, month, r FROM t) GROUP BY ALL),
v AS (SELECT year, month, src AS id FROM m UNION SELECT year, month, dst FROM m)
SELECT v.year, v.month, v.id, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM v LEFT JOIN c ON v.year = c.year AND v.month = c.month AND v.id = c.id

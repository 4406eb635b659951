WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), k AS (SELECT * FROM e),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM k WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id)
SELECT v.id, CAST(coalesce(c.n, 0) AS BIGINT) AS value FROM (SELECT src AS id FROM k UNION SELECT dst FROM k) v LEFT JOIN c ON v.id = c.id

WITH RECURSIVE e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), r AS (SELECT src, dst, count(*) AS n FROM e GROUP BY 1, 2),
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
pr AS (SELECT id, sum(delta) AS value FROM p GROUP BY id), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id),
d AS (SELECT id, sum(i) AS in_degree, sum(o) AS out_degree FROM
      (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id)
SELECT d.id, CAST(in_degree AS BIGINT) AS in_degree, CAST(out_degree AS BIGINT) AS out_degree,
       CAST(in_degree + out_degree AS BIGINT) AS degree, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles, pr.value AS pagerank
FROM d LEFT JOIN c ON d.id = c.id LEFT JOIN pr ON d.id = pr.id

WITH RECURSIVE e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), k AS (SELECT * FROM e),
r AS (SELECT src, dst, count(*) AS n FROM k GROUP BY 1, 2),
w AS (SELECT src, dst, n / sum(n) OVER (PARTITION BY src) AS w FROM r),
vv AS (SELECT src AS id FROM r UNION SELECT dst FROM r),
p(step, id, delta) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM vv
  UNION ALL
  SELECT p.step + 1, w.dst, 0.85 * sum(p.delta * w.w) FROM p JOIN w ON p.id = w.src
  WHERE p.delta > 0.001 GROUP BY p.step, w.dst),
pr AS (SELECT id, sum(delta) AS value FROM p GROUP BY id)
SELECT id, value, row_number() OVER (ORDER BY value DESC, id ASC) AS position FROM pr

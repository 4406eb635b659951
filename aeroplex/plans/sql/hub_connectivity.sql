-- Airports within two flights of each hub, and its share of all two-flight paths.
WITH r AS (SELECT Origin AS s, Dest AS d, count(*) AS n FROM ontime_flights WHERE Origin <> Dest GROUP BY 1, 2),
p AS (SELECT a.d AS id, sum(a.n * b.n) AS paths FROM r a JOIN r b ON a.d = b.s AND a.s <> b.d GROUP BY 1),
w AS (SELECT s AS id, d AS o FROM r UNION SELECT a.s, b.d FROM r a JOIN r b ON a.d = b.s AND a.s <> b.d),
c AS (SELECT id, count(*) AS reachable FROM w GROUP BY 1)
SELECT id, reachable, CAST(paths AS BIGINT) AS paths, paths / (SELECT sum(paths) FROM p) AS share FROM p JOIN c USING (id)

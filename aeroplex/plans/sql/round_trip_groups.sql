WITH RECURSIVE r AS (SELECT DISTINCT Origin AS a, Dest AS b FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
v AS (SELECT a AS id FROM r UNION SELECT b FROM r),
reach(a, b) AS (SELECT id, id FROM v UNION SELECT reach.a, r.b FROM reach JOIN r ON reach.b = r.a),
g AS (SELECT x.a AS id, min(x.b) AS group_id FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS airports FROM g

-- Per carrier: airports, flights, routes, self-loop flights and triangles of its own route graph.
WITH e AS (SELECT UniqueCarrier AS carrier, Origin AS src, Dest AS dst FROM ontime_flights
           WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL),
u AS (SELECT DISTINCT carrier, least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT x.carrier, count(*) AS triangles FROM u x
      JOIN u y ON x.carrier = y.carrier AND x.b = y.a
      JOIN u z ON z.carrier = x.carrier AND z.a = x.a AND z.b = y.b GROUP BY x.carrier),
s AS (SELECT carrier, count(*) AS flights, count(DISTINCT (src, dst)) AS routes,
             count(*) FILTER (WHERE src = dst) AS self_loop_flights FROM e GROUP BY carrier),
v AS (SELECT carrier, count(*) AS airports FROM (SELECT carrier, src AS id FROM e UNION SELECT carrier, dst FROM e)
      GROUP BY carrier)
SELECT s.carrier, v.airports, s.flights, s.routes, s.self_loop_flights, CAST(coalesce(t.triangles, 0) AS BIGINT) AS triangles
FROM s JOIN v ON s.carrier = v.carrier LEFT JOIN t ON s.carrier = t.carrier

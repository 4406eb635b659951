WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
d AS (SELECT id, sum(i) AS ind, sum(o) AS outd FROM
      (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id)
SELECT (SELECT count(*) FROM d) AS vertices,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS routes,
       (SELECT count(*) FROM u) AS undirected_edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loop_edges,
       (SELECT count(*) FROM d WHERE ind = 0) AS source_vertices,
       (SELECT count(*) FROM d WHERE outd = 0) AS sink_vertices,
       (SELECT count(*) FROM d WHERE id NOT IN (SELECT iata FROM airport_master WHERE iata IS NOT NULL)) AS unknown_vertices,
       (SELECT count(*) FROM t) AS triangles

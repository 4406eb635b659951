-- Final state of the running per-airport counts: arrivals, departures, degree.
WITH e AS (SELECT Origin AS src, Dest AS dst FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
d AS (SELECT id, sum(i) AS in_degree, sum(o) AS out_degree FROM
      (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id)
SELECT id, CAST(in_degree AS BIGINT) AS in_degree, CAST(out_degree AS BIGINT) AS out_degree,
       CAST(in_degree + out_degree AS BIGINT) AS degree FROM d

WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
d AS (SELECT id, sum(i) AS arrivals, sum(o) AS departures FROM
      (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id)
SELECT id AS code, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals FROM d
WHERE id NOT IN (SELECT iata FROM airport_master WHERE iata IS NOT NULL)

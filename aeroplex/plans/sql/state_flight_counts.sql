WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
), s AS (SELECT e.src, e.dst, CASE WHEN a.iata IS NULL THEN '' ELSE a.state END AS src_state,
                 CASE WHEN b.iata IS NULL THEN '' ELSE b.state END AS dest_state
          FROM e LEFT JOIN ap a ON e.src = a.iata LEFT JOIN ap b ON e.dst = b.iata)
SELECT state, count(*) AS flights FROM (
  SELECT src_state AS state FROM s WHERE src_state IS NOT NULL
  UNION ALL
  SELECT dest_state FROM s WHERE dest_state IS NOT NULL AND (src_state IS NULL OR dest_state <> src_state)
) GROUP BY state

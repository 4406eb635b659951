-- Least airport row per non-null code.
WITH ap AS (
  SELECT iata, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM airport_master WHERE iata IS NOT NULL) WHERE rn = 1
)
SELECT * FROM ap

WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), m AS (SELECT Year AS year, Month AS month, src, dst FROM e WHERE Year IS NOT NULL AND Month IS NOT NULL),
d AS (SELECT year, month, id, count(*) AS degree FROM (SELECT year, month, src AS id FROM m UNION ALL SELECT year, month, dst FROM m) GROUP BY ALL)
SELECT year, month, id, degree, row_number() OVER (PARTITION BY year, month ORDER BY degree DESC, id ASC) AS position FROM d

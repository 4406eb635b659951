WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), k AS (SELECT * FROM e),
d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM k UNION ALL SELECT dst FROM k) GROUP BY id)
SELECT id, degree, row_number() OVER (ORDER BY degree DESC, id ASC) AS position FROM d

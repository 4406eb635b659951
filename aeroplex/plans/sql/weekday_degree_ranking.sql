WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
m AS (SELECT DayOfWeek AS day_of_week, src, dst FROM e WHERE DayOfWeek IS NOT NULL),
d AS (SELECT day_of_week, id, count(*) AS degree FROM (SELECT day_of_week, src AS id FROM m UNION ALL SELECT day_of_week, dst FROM m) GROUP BY ALL)
SELECT day_of_week, id, degree, row_number() OVER (PARTITION BY day_of_week ORDER BY degree DESC, id ASC) AS position FROM d

WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL), r AS (SELECT src, dst, count(*) AS flights FROM e GROUP BY src, dst)
SELECT row_number() OVER (ORDER BY flights DESC, src ASC, dst ASC) AS position, src, dst, flights FROM r

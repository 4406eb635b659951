-- Every way of one or two later flights is listed for each cancelled flight, and the earliest arrival kept.
WITH t AS (
  SELECT *, try_cast(CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CRSDepTime END AS INT) AS d,
         try_cast(CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN CRSArrTime END AS INT) AS a,
         try_cast(Year || '-' || Month || '-' || DayofMonth AS DATE) AS day
  FROM ontime_flights WHERE Origin <> Dest),
f AS (
  SELECT Origin AS origin, Dest AS dest, day + to_minutes(d // 100 * 60 + d % 100) AS departs,
         day + to_minutes(a // 100 * 60 + a % 100 + CASE WHEN a < d THEN 1440 ELSE 0 END) AS arrives,
         coalesce(Cancelled = '1', false) AS cancelled, coalesce(Diverted = '1', false) AS diverted
  FROM t WHERE day IS NOT NULL AND d <= 2400 AND a <= 2400 AND d % 100 < 60 AND a % 100 < 60),
q AS (SELECT origin, dest, departs, arrives, count(*) AS flights FROM f WHERE cancelled GROUP BY ALL),
o AS (SELECT DISTINCT origin, dest, departs, arrives FROM f WHERE NOT cancelled AND NOT diverted),
w AS (
  SELECT q.origin, q.dest, q.departs, o.arrives AS new_arrival, 0 AS changes
  FROM q JOIN o ON o.origin = q.origin AND o.dest = q.dest AND o.departs >= q.departs
  UNION ALL
  SELECT q.origin, q.dest, q.departs, y.arrives, 1
  FROM q JOIN o x ON x.origin = q.origin AND x.departs >= q.departs
  JOIN o y ON y.origin = x.dest AND y.dest = q.dest AND y.departs >= x.arrives + INTERVAL 30 MINUTE),
b AS (SELECT origin, dest, departs, min((new_arrival, changes)) AS best FROM w GROUP BY ALL)
SELECT q.*, best[1] AS new_arrival, CAST(best[2] AS BIGINT) AS changes FROM q LEFT JOIN b USING (origin, dest, departs)

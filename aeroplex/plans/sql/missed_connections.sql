WITH t AS (
  SELECT *, try_cast(CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CRSDepTime END AS INT) AS d,
         try_cast(CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN CRSArrTime END AS INT) AS a,
         try_cast(Year || '-' || Month || '-' || DayofMonth AS DATE) AS day
  FROM ontime_flights WHERE Origin <> Dest),
f AS (
  SELECT Origin, Dest, (day - DATE '1970-01-01') * 1440 + d // 100 * 60 + d % 100 AS leaves,
         (day - DATE '1970-01-01') * 1440 + a // 100 * 60 + a % 100 + CASE WHEN a < d THEN 1440 ELSE 0 END AS arrives,
         coalesce(Cancelled = '1', false) AS cancelled, coalesce(Diverted = '1', false) AS diverted,
         CASE WHEN regexp_full_match(ArrDelay, '-?[0-9]+') THEN CAST(ArrDelay AS BIGINT) ELSE 0 END AS late_in,
         CASE WHEN regexp_full_match(DepDelay, '-?[0-9]+') THEN CAST(DepDelay AS BIGINT) ELSE 0 END AS late_out
  FROM t WHERE day IS NOT NULL AND d <= 2400 AND a <= 2400 AND d % 100 < 60 AND a % 100 < 60),
c AS (
  SELECT x.Dest AS id, x.cancelled OR x.diverted OR y.cancelled OR y.leaves + y.late_out - x.arrives - x.late_in < 30 AS missed
  FROM f x JOIN f y ON x.Dest = y.Origin AND y.leaves BETWEEN x.arrives + 30 AND x.arrives + 180 AND y.Dest <> x.Origin)
SELECT id, count(*) AS connections, CAST(count(*) FILTER (WHERE missed) AS BIGINT) AS missed, count(*) FILTER (WHERE missed) / count(*) AS share
FROM c GROUP BY id

-- Planned departures that a late arrival of the same aircraft missed, whichever row comes first.
WITH t AS (
  SELECT *, try_cast(CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CRSDepTime END AS INT) AS d,
         try_cast(CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN CRSArrTime END AS INT) AS a,
         try_cast(Year || '-' || Month || '-' || DayofMonth AS DATE) AS day
  FROM ontime_flights WHERE Origin <> Dest AND NOT regexp_full_match(TailNum, '0*|NA')),
f AS (
  SELECT TailNum AS tail, Origin, Dest, day + to_minutes(d // 100 * 60 + d % 100) AS departs,
         day + to_minutes(a // 100 * 60 + a % 100 + CASE WHEN a < d THEN 1440 ELSE 0 END) AS arrives,
         CASE WHEN coalesce(Cancelled, '') <> '1' AND coalesce(Diverted, '') <> '1' AND regexp_full_match(ArrDelay, '-?[0-9]{1,9}') THEN CAST(ArrDelay AS BIGINT) END AS late
  FROM t WHERE day IS NOT NULL AND d <= 2400 AND a <= 2400 AND d % 100 < 60 AND a % 100 < 60)
SELECT y.tail, y.Origin AS airport, y.departs, max(x.late - date_diff('minute', x.arrives, y.departs)) AS late_minutes
FROM f x JOIN f y ON x.tail = y.tail AND x.Dest = y.Origin AND x.arrives <= y.departs AND x.late > date_diff('minute', x.arrives, y.departs)
GROUP BY ALL

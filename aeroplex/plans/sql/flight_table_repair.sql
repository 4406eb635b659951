-- Flights with both endpoints, with repaired codes, distances and weekdays, each distinct row once.
WITH l AS (SELECT DISTINCT iata FROM airport_master WHERE iata IS NOT NULL),
t AS (SELECT * REPLACE (
    CASE WHEN Origin NOT IN (FROM l) AND translate(trim(Origin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN (FROM l)
         THEN translate(trim(Origin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') ELSE Origin END AS Origin,
    CASE WHEN Dest NOT IN (FROM l) AND translate(trim(Dest, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN (FROM l)
         THEN translate(trim(Dest, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') ELSE Dest END AS Dest),
    regexp_replace(regexp_replace(Distance, '[ ,]', '', 'g'), '\.0$', '') AS digits
  FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
m AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{1,9}') THEN CAST(digits AS INT) END AS miles FROM t),
u AS (SELECT Origin, Dest, miles AS usual FROM m WHERE miles IS NOT NULL GROUP BY Origin, Dest, miles
      QUALIFY row_number() OVER (PARTITION BY Origin, Dest ORDER BY count(*) DESC, miles) = 1)
SELECT DISTINCT m.* EXCLUDE (digits, miles) REPLACE (CAST(coalesce(miles, usual) AS VARCHAR) AS Distance,
  CAST(CASE WHEN TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) IS NOT NULL
       THEN isodow(TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)) ELSE DayOfWeek END AS INT) AS DayOfWeek)
FROM m LEFT JOIN u ON m.Origin = u.Origin AND m.Dest = u.Dest

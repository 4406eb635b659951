-- Punctuality by carrier, origin, destination, month and planned departure hour.
WITH f AS (SELECT *, coalesce(Cancelled = '1', false) AS c, coalesce(Diverted = '1', false) AS d,
    CASE WHEN regexp_full_match(ArrDelay, '-?[0-9]+') THEN CAST(ArrDelay AS BIGINT) END AS a,
    CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') AND TRY_CAST(CRSDepTime AS INT) <= 2400
         THEN CAST(CRSDepTime AS INT) // 100 % 24 END AS h FROM ontime_flights),
m AS (SELECT 'carrier' AS dimension, UniqueCarrier AS member, * FROM f UNION ALL SELECT 'origin', Origin, * FROM f
      UNION ALL SELECT 'dest', Dest, * FROM f UNION ALL SELECT 'month', CAST(Month AS VARCHAR), * FROM f
      UNION ALL SELECT 'hour', CAST(h AS VARCHAR), * FROM f),
r AS (SELECT *, CASE WHEN NOT c AND NOT d THEN a END AS delay FROM m WHERE member IS NOT NULL)
SELECT dimension, member, count(*) AS flights, count(*) FILTER (c) AS cancelled, count(*) FILTER (d) AS diverted,
  count(delay) AS arrived, count(*) FILTER (delay >= 15) AS late, avg(delay) AS mean_delay,
  CAST(coalesce(sum(TRY_CAST(CarrierDelay AS BIGINT)) FILTER (delay IS NOT NULL AND regexp_full_match(CarrierDelay, '-?[0-9]+')), 0) AS BIGINT) AS carrier_minutes,
  CAST(coalesce(sum(TRY_CAST(WeatherDelay AS BIGINT)) FILTER (delay IS NOT NULL AND regexp_full_match(WeatherDelay, '-?[0-9]+')), 0) AS BIGINT) AS weather_minutes,
  CAST(coalesce(sum(TRY_CAST(NASDelay AS BIGINT)) FILTER (delay IS NOT NULL AND regexp_full_match(NASDelay, '-?[0-9]+')), 0) AS BIGINT) AS nas_minutes,
  CAST(coalesce(sum(TRY_CAST(SecurityDelay AS BIGINT)) FILTER (delay IS NOT NULL AND regexp_full_match(SecurityDelay, '-?[0-9]+')), 0) AS BIGINT) AS security_minutes,
  CAST(coalesce(sum(TRY_CAST(LateAircraftDelay AS BIGINT)) FILTER (delay IS NOT NULL AND regexp_full_match(LateAircraftDelay, '-?[0-9]+')), 0) AS BIGINT) AS late_aircraft_minutes
FROM r GROUP BY 1, 2

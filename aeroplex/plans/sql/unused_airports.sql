WITH e AS (SELECT Origin AS src, Dest AS dst, * FROM ontime_flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL)
SELECT iata, count(*) AS rows FROM airport_master
WHERE iata IS NOT NULL AND iata NOT IN (SELECT src FROM e UNION SELECT dst FROM e)
GROUP BY iata

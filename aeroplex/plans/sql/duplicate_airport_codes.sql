SELECT iata, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_master b WHERE b.iata = a.iata)) AS records
FROM airport_master a WHERE iata IS NOT NULL GROUP BY iata HAVING count(*) > 1

SELECT iata, latitude, longitude,
       abs(longitude - (-128.1780)) / ((-64.4999) - (-128.1780)) * 900 AS x,
       abs(latitude - 50.6381) / (50.6381 - 22.6597) * 400 AS y
FROM airport_master

-- After all deliveries: the latest delivery's accepted rows per file.
WITH lf AS (SELECT * FROM landing_lines WHERE starts_with(file, 'ontime/')),
latest AS (SELECT file, max(delivered_at) AS d FROM lf GROUP BY file),
c AS (SELECT lf.file, lf.line_no, lf.delivered_at, lf.line,
        CASE WHEN lf.line_no = 1 THEN regexp_replace(regexp_replace(lf.line, '\r$', ''), '^\x{FEFF}', '')
             ELSE regexp_replace(lf.line, '\r$', '') END AS t
      FROM lf JOIN latest ON lf.file = latest.file AND lf.delivered_at = latest.d),
k AS (SELECT *, regexp_extract_all(t || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f, len(string_split(regexp_replace(t, '"(?:[^"]|"")*("|$)', '', 'g'), ',')) AS nf FROM c WHERE t <> '' AND lower(t) <> 'year,month,dayofmonth,dayofweek,deptime,crsdeptime,arrtime,crsarrtime,uniquecarrier,flightnum,tailnum,actualelapsedtime,crselapsedtime,airtime,arrdelay,depdelay,origin,dest,distance,taxiin,taxiout,cancelled,cancellationcode,diverted,carrierdelay,weatherdelay,nasdelay,securitydelay,lateaircraftdelay'),
j AS (SELECT *, CASE WHEN nf <> 29 THEN 'field_count'
        WHEN NOT ((f[1] = '' OR regexp_full_match(f[1], '-?[0-9]+')) AND (f[2] = '' OR regexp_full_match(f[2], '-?[0-9]+'))
              AND (f[3] = '' OR regexp_full_match(f[3], '-?[0-9]+')) AND (f[4] = '' OR regexp_full_match(f[4], '-?[0-9]+')))
        THEN 'bad_number' END AS reason FROM k)
SELECT file, line_no, delivered_at, CAST(CASE WHEN f[1] = '' THEN NULL WHEN f[1][1] = '"' THEN nullif(replace(regexp_replace(f[1], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[1] END AS INTEGER) AS Year, CAST(CASE WHEN f[2] = '' THEN NULL WHEN f[2][1] = '"' THEN nullif(replace(regexp_replace(f[2], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[2] END AS INTEGER) AS Month, CAST(CASE WHEN f[3] = '' THEN NULL WHEN f[3][1] = '"' THEN nullif(replace(regexp_replace(f[3], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[3] END AS INTEGER) AS DayofMonth, CAST(CASE WHEN f[4] = '' THEN NULL WHEN f[4][1] = '"' THEN nullif(replace(regexp_replace(f[4], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[4] END AS INTEGER) AS DayOfWeek, CASE WHEN f[5] = '' THEN NULL WHEN f[5][1] = '"' THEN nullif(replace(regexp_replace(f[5], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[5] END AS DepTime, CASE WHEN f[6] = '' THEN NULL WHEN f[6][1] = '"' THEN nullif(replace(regexp_replace(f[6], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[6] END AS CRSDepTime, CASE WHEN f[7] = '' THEN NULL WHEN f[7][1] = '"' THEN nullif(replace(regexp_replace(f[7], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[7] END AS ArrTime, CASE WHEN f[8] = '' THEN NULL WHEN f[8][1] = '"' THEN nullif(replace(regexp_replace(f[8], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[8] END AS CRSArrTime, CASE WHEN f[9] = '' THEN NULL WHEN f[9][1] = '"' THEN nullif(replace(regexp_replace(f[9], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[9] END AS UniqueCarrier, CASE WHEN f[10] = '' THEN NULL WHEN f[10][1] = '"' THEN nullif(replace(regexp_replace(f[10], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[10] END AS FlightNum, CASE WHEN f[11] = '' THEN NULL WHEN f[11][1] = '"' THEN nullif(replace(regexp_replace(f[11], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[11] END AS TailNum, CASE WHEN f[12] = '' THEN NULL WHEN f[12][1] = '"' THEN nullif(replace(regexp_replace(f[12], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[12] END AS ActualElapsedTime, CASE WHEN f[13] = '' THEN NULL WHEN f[13][1] = '"' THEN nullif(replace(regexp_replace(f[13], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[13] END AS CRSElapsedTime, CASE WHEN f[14] = '' THEN NULL WHEN f[14][1] = '"' THEN nullif(replace(regexp_replace(f[14], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[14] END AS AirTime, CASE WHEN f[15] = '' THEN NULL WHEN f[15][1] = '"' THEN nullif(replace(regexp_replace(f[15], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[15] END AS ArrDelay, CASE WHEN f[16] = '' THEN NULL WHEN f[16][1] = '"' THEN nullif(replace(regexp_replace(f[16], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[16] END AS DepDelay, CASE WHEN f[17] = '' THEN NULL WHEN f[17][1] = '"' THEN nullif(replace(regexp_replace(f[17], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[17] END AS Origin, CASE WHEN f[18] = '' THEN NULL WHEN f[18][1] = '"' THEN nullif(replace(regexp_replace(f[18], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[18] END AS Dest, CASE WHEN f[19] = '' THEN NULL WHEN f[19][1] = '"' THEN nullif(replace(regexp_replace(f[19], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[19] END AS Distance, CASE WHEN f[20] = '' THEN NULL WHEN f[20][1] = '"' THEN nullif(replace(regexp_replace(f[20], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[20] END AS TaxiIn, CASE WHEN f[21] = '' THEN NULL WHEN f[21][1] = '"' THEN nullif(replace(regexp_replace(f[21], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[21] END AS TaxiOut, CASE WHEN f[22] = '' THEN NULL WHEN f[22][1] = '"' THEN nullif(replace(regexp_replace(f[22], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[22] END AS Cancelled, CASE WHEN f[23] = '' THEN NULL WHEN f[23][1] = '"' THEN nullif(replace(regexp_replace(f[23], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[23] END AS CancellationCode, CASE WHEN f[24] = '' THEN NULL WHEN f[24][1] = '"' THEN nullif(replace(regexp_replace(f[24], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[24] END AS Diverted, CASE WHEN f[25] = '' THEN NULL WHEN f[25][1] = '"' THEN nullif(replace(regexp_replace(f[25], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[25] END AS CarrierDelay, CASE WHEN f[26] = '' THEN NULL WHEN f[26][1] = '"' THEN nullif(replace(regexp_replace(f[26], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[26] END AS WeatherDelay, CASE WHEN f[27] = '' THEN NULL WHEN f[27][1] = '"' THEN nullif(replace(regexp_replace(f[27], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[27] END AS NASDelay, CASE WHEN f[28] = '' THEN NULL WHEN f[28][1] = '"' THEN nullif(replace(regexp_replace(f[28], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[28] END AS SecurityDelay, CASE WHEN f[29] = '' THEN NULL WHEN f[29][1] = '"' THEN nullif(replace(regexp_replace(f[29], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[29] END AS LateAircraftDelay FROM j WHERE reason IS NULL

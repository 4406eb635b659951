-- Arrivals and departures over the final loaded rows.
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
, r AS (SELECT CASE WHEN f[17] = '' THEN NULL WHEN f[17][1] = '"' THEN nullif(replace(regexp_replace(f[17], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[17] END AS o, CASE WHEN f[18] = '' THEN NULL WHEN f[18][1] = '"' THEN nullif(replace(regexp_replace(f[18], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[18] END AS d FROM j WHERE reason IS NULL),
e AS (SELECT o, d FROM r WHERE o IS NOT NULL AND d IS NOT NULL),
s AS (SELECT id, sum(a) AS arrivals, sum(p) AS departures FROM
      (SELECT d AS id, 1 AS a, 0 AS p FROM e UNION ALL SELECT o, 0, 1 FROM e) GROUP BY id)
SELECT id, CAST(arrivals AS BIGINT) AS arrivals, CAST(departures AS BIGINT) AS departures,
       CAST(arrivals + departures AS BIGINT) AS degree FROM s

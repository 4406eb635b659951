-- Typed airports of each airport file's latest delivery.
WITH lf AS (SELECT * FROM landing_lines WHERE starts_with(file, 'airports/')),
latest AS (SELECT file, max(delivered_at) AS d FROM lf GROUP BY file),
c AS (SELECT lf.file, lf.line_no, regexp_replace(regexp_replace(lf.line, '\r$', ''), '^\x{FEFF}', '') AS t
      FROM lf JOIN latest ON lf.file = latest.file AND lf.delivered_at = latest.d),
k AS (SELECT *, regexp_extract_all(t || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f, len(string_split(regexp_replace(t, '"(?:[^"]|"")*("|$)', '', 'g'), ',')) AS nf FROM c WHERE line_no <> 1 AND t <> '')
SELECT file, line_no, CASE WHEN f[1] = '' THEN NULL WHEN f[1][1] = '"' THEN nullif(replace(regexp_replace(f[1], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[1] END AS iata, CASE WHEN f[2] = '' THEN NULL WHEN f[2][1] = '"' THEN nullif(replace(regexp_replace(f[2], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[2] END AS airport, CASE WHEN f[3] = '' THEN NULL WHEN f[3][1] = '"' THEN nullif(replace(regexp_replace(f[3], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[3] END AS city, CASE WHEN f[4] = '' THEN NULL WHEN f[4][1] = '"' THEN nullif(replace(regexp_replace(f[4], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[4] END AS state, CASE WHEN f[5] = '' THEN NULL WHEN f[5][1] = '"' THEN nullif(replace(regexp_replace(f[5], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[5] END AS country, CAST(CASE WHEN f[6] = '' THEN NULL WHEN f[6][1] = '"' THEN nullif(replace(regexp_replace(f[6], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[6] END AS DOUBLE) AS latitude, CAST(CASE WHEN f[7] = '' THEN NULL WHEN f[7][1] = '"' THEN nullif(replace(regexp_replace(f[7], '^"|"$', '', 'g'), '""', '"'), '') ELSE f[7] END AS DOUBLE) AS longitude FROM k
WHERE nf = 7 AND (f[6] = '' OR regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?'))
  AND (f[7] = '' OR regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?'))

-- Per CSV file: lines, loaded, rejected, CRLF lines and the event-time span of loaded rows.
WITH p AS (
  SELECT file_name, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM behavior_csv
), t AS (
  SELECT file_name, line, len(f) = 5
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AS ok,
    CASE WHEN len(f) = 5 THEN TRY_CAST(f[5] AS BIGINT) END AS ts
  FROM p
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines,
       min(ts) FILTER (WHERE ok) AS min_ts, max(ts) FILTER (WHERE ok) AS max_ts
FROM t GROUP BY file_name

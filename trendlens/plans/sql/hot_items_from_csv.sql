-- Hot items over the strictly parsed lines of the behaviour CSV feed.
WITH p AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM behavior_csv
), loaded AS (
  SELECT CAST(f[2] AS BIGINT) AS item_id, nullif(f[4], '') AS behavior, CAST(f[5] AS BIGINT) AS ts FROM p
  WHERE len(f) = 5
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
), counts AS (
  SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM loaded, range(1, 13) r(i) WHERE behavior = 'pv' GROUP BY 1, 2
)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts QUALIFY rank <= 3

-- Lines of the behaviour CSV feed that fail the strict parse, with the first failing check.
WITH p AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM behavior_csv
), r AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> 5 THEN 'field_count'
         WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_user_id'
         WHEN NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_item_id'
         WHEN NOT (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN 'bad_category_id'
         WHEN NOT (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL) THEN 'bad_ts'
    END AS reason
  FROM p
)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL

-- Occurrences of every token over all lines, and the number of lines holding it.
WITH l AS (SELECT row_number() OVER () AS rid, value FROM text_lines),
t AS (SELECT rid, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM l)
SELECT word, count(*) AS word_count, count(DISTINCT rid) AS lines FROM t GROUP BY 1

-- Per channel and UTC arrival hour, counts of line shapes that change tokenising.
SELECT channel, to_timestamp((epoch_us(arrival_time) // 3600000000) * 3600) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t\x0B\f\r]+')) AS blank_lines,
       count(*) FILTER (WHERE suffix(value, chr(13))) AS cr_lines,
       count(*) FILTER (WHERE len(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) > 400) AS long_lines,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM text_lines GROUP BY 1, 2

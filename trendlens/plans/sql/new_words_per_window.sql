-- Each non-empty word's first 5-second window and its count there.
WITH t AS (SELECT (epoch_us(arrival_time) // 1000 // 5000 + 1) * 5000 AS window_end_ms, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM text_lines),
c AS (SELECT window_end_ms, word, count(*) AS word_count FROM t WHERE word <> '' GROUP BY 1, 2)
SELECT word, min(window_end_ms) AS first_window_end_ms, arg_min(word_count, window_end_ms) AS first_count FROM c GROUP BY 1

-- One row per token of each line, with its 0-based position.
WITH t AS (SELECT arrival_time, channel, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM text_lines)
SELECT arrival_time, channel, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS word FROM t

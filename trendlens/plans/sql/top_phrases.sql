-- The 1,000 pairs of neighbouring words with the highest log-likelihood ratio.
WITH l AS (SELECT list_filter(string_split_regex(value, '[ \t\n\x0B\f\r]'), lambda x: x <> '') AS w FROM text_lines),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM l WHERE len(w) > 1),
c AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS c FROM p GROUP BY ALL),
t AS (
  SELECT *, CAST(sum(c) OVER () AS DOUBLE) AS n, CAST(sum(c) OVER (PARTITION BY first_word) AS DOUBLE) AS f,
         CAST(sum(c) OVER (PARTITION BY second_word) AS DOUBLE) AS s FROM c
), g AS (
  SELECT first_word, second_word, c, round(2 * (c * ln(c * n / (f * s))
    + CASE WHEN f > c THEN (f - c) * ln((f - c) * n / (f * (n - s))) ELSE 0 END
    + CASE WHEN s > c THEN (s - c) * ln((s - c) * n / ((n - f) * s)) ELSE 0 END
    + CASE WHEN n - f - s + c > 0 THEN (n - f - s + c) * ln((n - f - s + c) * n / ((n - f) * (n - s))) ELSE 0 END), 3) AS score
  FROM t WHERE c * n > f * s
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first_word, second_word) AS INT) AS rank,
       first_word, second_word, c AS pair_count, score
FROM g QUALIFY rank <= 1000

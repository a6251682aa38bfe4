-- Per 5-minute step, the 3 items whose share of views rose most over the hour before.
WITH v AS (SELECT item_id, ts - ((ts % 300) + 300) % 300 AS pane FROM user_behavior WHERE behavior = 'pv'),
w AS (
  SELECT item_id, pane + 300 * i AS e, count(*) FILTER (WHERE i <= 12) AS a, count(*) FILTER (WHERE i > 12) AS b
  FROM v, range(1, 25) r(i) GROUP BY ALL
), t AS (SELECT e, sum(a) AS all_a, sum(b) AS all_b FROM w GROUP BY e),
s AS (
  SELECT e, item_id, a, b, round(2 * (
      a * ln(a / (all_a * ((a + b) / (all_a + all_b))))
    + CASE WHEN b > 0 THEN b * ln(b / (all_b * ((a + b) / (all_a + all_b)))) ELSE 0 END), 3) AS surge
  FROM w JOIN t USING (e) WHERE a > 0 AND all_b > 0 AND a * all_b > b * all_a
)
SELECT e * 1000 AS window_end_ms, CAST(row_number() OVER (PARTITION BY e ORDER BY surge DESC, item_id) AS INT) AS rank,
       item_id, a AS view_count, b AS previous_count, surge
FROM s QUALIFY rank <= 3

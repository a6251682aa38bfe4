-- Lines sent more than once on one channel, with copies, smallest gap and time span.
WITH g AS (
  SELECT channel, value, arrival_time,
         epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER (PARTITION BY channel, value ORDER BY arrival_time)) AS gap
  FROM text_lines
)
SELECT channel, value, count(*) AS copies, min(gap) AS min_gap_us, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM g GROUP BY 1, 2 HAVING count(*) > 1

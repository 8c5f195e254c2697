WITH periods AS (
    SELECT host, metric,
           to_timestamp(CAST(floor(epoch(ts) / 300) AS BIGINT) * 300) AS period_start,
           count(*) AS n_samples,
           avg(value) AS avg_value
    FROM metric_samples
    GROUP BY ALL
)
SELECT c.host, c.period_start, c.period_start + INTERVAL 300 SECOND AS period_end,
       c.avg_value, p.avg_value AS prev_avg_value
FROM periods c
JOIN periods p
  ON p.host = c.host AND p.metric = c.metric
 AND p.period_start = c.period_start - INTERVAL 300 SECOND
WHERE c.metric = 'cpu_utilization' AND c.avg_value > 80 AND p.avg_value > 80

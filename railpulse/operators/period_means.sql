WITH periods AS (
    SELECT host, metric,
           to_timestamp(CAST(floor(epoch(ts) / 300) AS BIGINT) * 300) AS period_start,
           count(*) AS n_samples,
           avg(value) AS avg_value
    FROM metric_samples
    GROUP BY ALL
)
SELECT host, metric, period_start, period_start + INTERVAL 300 SECOND AS period_end,
       CAST(n_samples AS BIGINT) AS n_samples, avg_value
FROM periods

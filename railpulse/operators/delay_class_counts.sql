SELECT 'late' AS delay_class, CAST(count(*) AS BIGINT) AS n_facts, avg(delay_minutes) AS avg_delay
FROM delay_facts WHERE delay_minutes > 0
UNION ALL
SELECT 'on_time', CAST(count(*) AS BIGINT), avg(delay_minutes) FROM delay_facts WHERE delay_minutes = 0
UNION ALL
SELECT 'early', CAST(count(*) AS BIGINT), avg(delay_minutes) FROM delay_facts WHERE delay_minutes < 0

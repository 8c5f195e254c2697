SELECT trainType, avg(delay_minutes) AS avg_delay
FROM delay_facts
WHERE delay_minutes > 0
GROUP BY trainType

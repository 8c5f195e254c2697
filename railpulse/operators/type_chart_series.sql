SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, trainType ASC NULLS FIRST) AS INTEGER) AS rank, trainType, avg_delay
FROM (
    SELECT trainType, avg(delay_minutes) AS avg_delay
    FROM delay_facts
    WHERE delay_minutes > 0
    GROUP BY trainType
)
QUALIFY rank <= 10

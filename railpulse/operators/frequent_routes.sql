WITH route_stats AS (
    SELECT departureStation, destinationStation,
           departureStation || ' → ' || destinationStation AS route,
           avg(delay_minutes) AS avg_delay,
           count(*) AS num_trips,
           max(delay_minutes) AS max_delay
    FROM delay_facts
    WHERE delay_minutes > 0
    GROUP BY departureStation, destinationStation
),
top_routes AS (
    SELECT * FROM route_stats
    WHERE num_trips >= 3
    ORDER BY avg_delay DESC, departureStation ASC NULLS FIRST, destinationStation ASC NULLS FIRST
    LIMIT 15
)
SELECT * FROM route_stats WHERE num_trips >= 3

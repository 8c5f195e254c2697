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
),
summary AS (
    SELECT count(*) AS n,
           first(route ORDER BY avg_delay DESC, departureStation ASC NULLS FIRST, destinationStation ASC NULLS FIRST) AS worst_route,
           first(avg_delay ORDER BY avg_delay DESC, departureStation ASC NULLS FIRST, destinationStation ASC NULLS FIRST) AS worst_avg_delay,
           avg(avg_delay) AS overall_avg_delay
    FROM top_routes
)
SELECT worst_route,
       CASE WHEN n > 0 THEN '↑ ' || printf('%.1f', worst_avg_delay) || ' min' END AS worst_label,
       CASE WHEN n > 0 THEN printf('%.1f', overall_avg_delay) || ' min' END AS overall_label
FROM summary

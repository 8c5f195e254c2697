WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.*, row_number() OVER (
            PARTITION BY trainNumber, departureDate ORDER BY fetched_at DESC) AS rn
        FROM timetables t)
    WHERE rn = 1
),
listed AS (
    SELECT trainNumber, departureDate, timeTableRows AS stops,
           unnest(range(1, len(timeTableRows) + 1)) AS place
    FROM latest
),
sections AS (
    SELECT trainNumber, departureDate, place,
           stops[place].stationShortCode AS fromStation, stops[place + 1].stationShortCode AS toStation,
           CASE WHEN regexp_full_match(stops[place].scheduledTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place].scheduledTime AS TIMESTAMPTZ) END AS departure_due,
           CASE WHEN regexp_full_match(stops[place].actualTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place].actualTime AS TIMESTAMPTZ) END AS departed,
           CASE WHEN regexp_full_match(stops[place + 1].scheduledTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place + 1].scheduledTime AS TIMESTAMPTZ) END AS arrival_due,
           CASE WHEN regexp_full_match(stops[place + 1].actualTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place + 1].actualTime AS TIMESTAMPTZ) END AS arrived
    FROM listed
    WHERE stops[place].type = 'DEPARTURE' AND stops[place + 1].type = 'ARRIVAL'
)
SELECT fromStation, toStation, count(*) AS n_trips,
       avg(CAST(floor(epoch(arrived)) AS BIGINT) - CAST(floor(epoch(arrival_due)) AS BIGINT)
           - CAST(floor(epoch(departed)) AS BIGINT) + CAST(floor(epoch(departure_due)) AS BIGINT)) AS avg_lost_seconds
FROM sections
WHERE departure_due IS NOT NULL AND departed IS NOT NULL AND arrival_due IS NOT NULL AND arrived IS NOT NULL
GROUP BY fromStation, toStation

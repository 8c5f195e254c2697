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
timed AS (
    SELECT trainNumber, departureDate, place, stops[place].stationShortCode AS station, stops[place].type AS type,
           stops[place + 1].stationShortCode AS next_station,
           CASE WHEN regexp_full_match(stops[place].actualTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place].actualTime AS TIMESTAMPTZ) END AS actual,
           CASE WHEN regexp_full_match(stops[place].scheduledTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place].scheduledTime AS TIMESTAMPTZ) END AS scheduled
    FROM listed
),
passed AS (  -- of stops passed at the same instant, the last one listed
    SELECT * FROM timed
    WHERE actual IS NOT NULL AND scheduled IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trainNumber, departureDate, actual ORDER BY place DESC) = 1
),
sightings AS (
    SELECT trainNumber, departureDate, position_time, max(speed) AS speed
    FROM positions
    WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL AND position_time IS NOT NULL AND speed IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT p.*, s.station, s.next_station, CASE WHEN p.speed = 0 AND s.type = 'DEPARTURE' THEN s.place END AS halted
    FROM sightings p
    ASOF LEFT JOIN passed s
      ON p.trainNumber = s.trainNumber AND p.departureDate = s.departureDate AND p.position_time >= s.actual
),
series AS (  -- the difference of both row numbers stays the same within an unbroken series
    SELECT *,
           row_number() OVER (PARTITION BY trainNumber, departureDate ORDER BY position_time)
           - row_number() OVER (PARTITION BY trainNumber, departureDate, halted ORDER BY position_time) AS series
    FROM placed
)
SELECT trainNumber, departureDate, min(position_time) AS halt_start, max(position_time) AS halt_end,
       count(*) AS n_sightings, any_value(station) AS fromStation, any_value(next_station) AS toStation
FROM series
WHERE halted IS NOT NULL
GROUP BY trainNumber, departureDate, halted, series

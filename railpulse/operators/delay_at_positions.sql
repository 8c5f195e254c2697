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
)
SELECT p.trainNumber, p.departureDate, p.captured_at, p.position_time,
       p.location.coordinates[1] AS longitude, p.location.coordinates[2] AS latitude,
       s.station AS stationShortCode,
       CAST((CAST(floor(epoch(s.actual)) AS BIGINT) - CAST(floor(epoch(s.scheduled)) AS BIGINT)) // 60 AS INTEGER) AS delay_minutes
FROM positions p
ASOF LEFT JOIN passed s
  ON p.trainNumber = s.trainNumber AND p.departureDate = s.departureDate AND p.position_time >= s.actual

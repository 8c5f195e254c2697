WITH runs AS (
    SELECT DISTINCT trainNumber, departureDate
    FROM positions
    WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.*, row_number() OVER (
            PARTITION BY trainNumber, departureDate ORDER BY fetched_at DESC) AS rn
        FROM timetables t)
    WHERE rn = 1
),
journeys AS (
    SELECT trainNumber, departureDate, trainType, fetched_at, timeTableRows,
           list_filter(timeTableRows, lambda s: s.type = 'DEPARTURE')[1] AS origin,
           list_filter(timeTableRows, lambda s: s.type = 'ARRIVAL')[-1] AS terminus
    FROM latest
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(origin.scheduledTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(origin.scheduledTime AS TIMESTAMPTZ) END AS scheduled_time_ts,
           CASE WHEN regexp_full_match(coalesce(origin.actualTime, origin.scheduledTime), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(coalesce(origin.actualTime, origin.scheduledTime) AS TIMESTAMPTZ) END AS actual_time_ts
    FROM journeys
),
delays AS (
    SELECT *,
           CAST((CAST(floor(epoch(actual_time_ts)) AS BIGINT)
                 - CAST(floor(epoch(scheduled_time_ts)) AS BIGINT)) // 60 AS INTEGER) AS delay_minutes
    FROM timed
),
facts AS (
    SELECT d.trainNumber, d.trainType,
           d.origin.stationShortCode AS departureStation,
           d.terminus.stationShortCode AS destinationStation,
           d.scheduled_time_ts, d.actual_time_ts, d.delay_minutes, d.departureDate
    FROM delays d
    WHERE d.origin IS NOT NULL AND d.terminus IS NOT NULL AND d.delay_minutes IS NOT NULL
      AND EXISTS (SELECT 1 FROM runs r
                  WHERE r.trainNumber = d.trainNumber AND r.departureDate = d.departureDate)
)
SELECT trainNumber, trainType, departureStation, destinationStation, scheduled_time_ts, actual_time_ts, delay_minutes FROM facts

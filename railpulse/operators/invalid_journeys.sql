WITH latest AS (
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
)
SELECT trainNumber, departureDate, reason FROM (
    SELECT trainNumber, departureDate,
           CASE
               WHEN timeTableRows IS NULL OR len(timeTableRows) = 0 THEN 'no_stops'
               WHEN origin IS NULL THEN 'no_departure'
               WHEN terminus IS NULL THEN 'no_arrival'
               WHEN origin.scheduledTime IS NULL THEN 'no_scheduled_time'
               WHEN delay_minutes IS NULL THEN 'bad_time'
           END AS reason
    FROM delays)
WHERE reason IS NOT NULL

WITH runs AS (
    SELECT DISTINCT trainNumber, departureDate
    FROM positions
    WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL
),
ok AS (
    SELECT trainNumber AS run_train, departureDate AS run_date, requested_at, response_id,
           {'trainNumber': p_train, 'trainType': p_type, 'timeTableRows': p_rows} AS p
    FROM (
        SELECT *,
               CASE WHEN json_type(json_extract(body, '$[0]'), '$.trainNumber') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(json_extract(body, '$[0]'), '$.trainNumber') AS INTEGER) END AS p_train,
           CASE WHEN json_type(json_extract(body, '$[0]'), '$.trainType') = 'VARCHAR'
                THEN json_extract_string(json_extract(body, '$[0]'), '$.trainType') END AS p_type,
           CASE WHEN json_type(json_extract(body, '$[0]'), '$.departureDate') = 'VARCHAR'
                THEN json_extract_string(json_extract(body, '$[0]'), '$.departureDate') END AS p_date,
           CASE WHEN json_type(json_extract(body, '$[0]'), '$.timeTableRows') = 'ARRAY'
                THEN json_transform(json_extract(json_extract(body, '$[0]'), '$.timeTableRows'), '[{"stationShortCode":"VARCHAR","type":"VARCHAR","scheduledTime":"VARCHAR","actualTime":"VARCHAR"}]') END AS p_rows
        FROM responses
        WHERE (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0 ELSE false END))
),
latest AS (
    SELECT p.trainNumber, p.trainType, run_date AS departureDate, requested_at AS fetched_at,
           p.timeTableRows, run_train
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_train, run_date ORDER BY requested_at DESC, response_id DESC) AS rn
        FROM ok)
    WHERE rn = 1
      AND EXISTS (SELECT 1 FROM runs r WHERE r.trainNumber = run_train AND r.departureDate = run_date)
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
SELECT d.trainNumber, d.trainType,
       d.origin.stationShortCode AS departureStation,
       d.terminus.stationShortCode AS destinationStation,
       d.scheduled_time_ts, d.actual_time_ts, d.delay_minutes
FROM delays d
WHERE d.origin IS NOT NULL AND d.terminus IS NOT NULL AND d.delay_minutes IS NOT NULL

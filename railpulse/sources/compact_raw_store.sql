WITH polls AS (
    SELECT DISTINCT snapshot_id, captured_at, body
    FROM snapshots
    WHERE (status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0 ELSE false END)
),
elements AS (
    SELECT snapshot_id, captured_at, unnest(CAST(body AS JSON[])) AS e FROM polls
)
SELECT snapshot_id, captured_at,
       CASE WHEN json_type(e, '$.trainNumber') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(e, '$.trainNumber') AS BIGINT) END AS trainNumber,
           CASE WHEN json_type(e, '$.departureDate') = 'VARCHAR'
                THEN json_extract_string(e, '$.departureDate') END AS departureDate,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) END AS position_time,
       CASE WHEN json_type(e, '$.speed') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(e, '$.speed') AS BIGINT) END AS speed,
       CASE WHEN json_type(e, '$.accuracy') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(e, '$.accuracy') AS BIGINT) END AS accuracy,
       TRY_CAST(json_extract(e, '$.location.coordinates[0]') AS DOUBLE) AS longitude,
       TRY_CAST(json_extract(e, '$.location.coordinates[1]') AS DOUBLE) AS latitude,
       CAST(year(captured_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(captured_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(captured_at AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM elements

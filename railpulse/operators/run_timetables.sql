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
)
SELECT l.trainNumber, l.departureDate, l.fetched_at, l.trainType, l.timeTableRows
FROM latest l
WHERE EXISTS (SELECT 1 FROM runs r
              WHERE r.trainNumber = l.trainNumber AND r.departureDate = l.departureDate)

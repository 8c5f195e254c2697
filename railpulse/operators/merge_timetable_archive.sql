WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.*, row_number() OVER (
            PARTITION BY trainNumber, departureDate ORDER BY fetched_at DESC) AS rn
        FROM timetables t)
    WHERE rn = 1
)
SELECT trainNumber, departureDate, fetched_at, trainType, timeTableRows FROM latest

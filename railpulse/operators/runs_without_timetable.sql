WITH runs AS (
    SELECT DISTINCT trainNumber, departureDate
    FROM positions
    WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL
)
SELECT r.trainNumber, r.departureDate
FROM runs r
WHERE NOT EXISTS (
    SELECT 1 FROM timetables t
    WHERE CAST(t.trainNumber AS BIGINT) = r.trainNumber AND t.departureDate = r.departureDate)

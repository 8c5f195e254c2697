WITH runs AS (
    SELECT DISTINCT trainNumber, departureDate
    FROM positions
    WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL
)
SELECT trainNumber, departureDate FROM runs

SELECT trainNumber, departureDate,
       count(*) AS n_sightings,
       min(captured_at) AS first_captured_at,
       max(captured_at) AS last_captured_at
FROM positions
WHERE make_date(year, month, day) BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
  AND trainNumber IS NOT NULL AND departureDate IS NOT NULL
GROUP BY trainNumber, departureDate

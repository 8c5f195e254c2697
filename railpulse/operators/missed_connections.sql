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
sections AS (
    SELECT trainNumber, departureDate, place,
           stops[place].stationShortCode AS fromStation, stops[place + 1].stationShortCode AS toStation,
           CASE WHEN regexp_full_match(stops[place].scheduledTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place].scheduledTime AS TIMESTAMPTZ) END AS departure_due,
           CASE WHEN regexp_full_match(stops[place].actualTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place].actualTime AS TIMESTAMPTZ) END AS departed,
           CASE WHEN regexp_full_match(stops[place + 1].scheduledTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place + 1].scheduledTime AS TIMESTAMPTZ) END AS arrival_due,
           CASE WHEN regexp_full_match(stops[place + 1].actualTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(stops[place + 1].actualTime AS TIMESTAMPTZ) END AS arrived
    FROM listed
    WHERE stops[place].type = 'DEPARTURE' AND stops[place + 1].type = 'ARRIVAL'
),
named AS (
    SELECT * FROM sections WHERE fromStation IS NOT NULL AND toStation IS NOT NULL
),
planned AS (
    SELECT a.fromStation, a.toStation AS viaStation, d.toStation, a.arrived, d.departed
    FROM named a
    JOIN named d
      ON d.fromStation = a.toStation AND d.toStation <> a.fromStation
     AND d.departure_due BETWEEN a.arrival_due + INTERVAL 5 MINUTE AND a.arrival_due + INTERVAL 60 MINUTE
     AND (d.trainNumber <> a.trainNumber OR d.departureDate <> a.departureDate)
    QUALIFY row_number() OVER (
        PARTITION BY a.trainNumber, a.departureDate, a.place, d.toStation
        ORDER BY d.departure_due, d.trainNumber, d.departureDate, d.place) = 1
)
SELECT fromStation, viaStation, toStation, count(*) AS n_connections, count(*) FILTER (departed < arrived) AS n_missed
FROM planned
WHERE arrived IS NOT NULL AND departed IS NOT NULL
GROUP BY fromStation, viaStation, toStation

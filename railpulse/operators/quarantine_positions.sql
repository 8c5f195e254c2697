SELECT * FROM (
    SELECT *,
           CASE
               WHEN trainNumber IS NULL OR departureDate IS NULL THEN 'missing_key'
               WHEN NOT regexp_full_match(departureDate, '\d{4}-\d{2}-\d{2}')
                    OR try_strptime(departureDate, '%Y-%m-%d') IS NULL
                    OR strftime(try_strptime(departureDate, '%Y-%m-%d'), '%Y-%m-%d') <> departureDate
                   THEN 'bad_date'
           END AS reason
    FROM positions)
WHERE reason IS NOT NULL

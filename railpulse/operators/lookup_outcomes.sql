SELECT outcome,
       CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT (trainNumber, departureDate)) AS BIGINT) AS n_runs
FROM (
    SELECT *,
           CASE
               WHEN status IS NULL THEN 'failed'
               WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
               WHEN (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0 ELSE false END) THEN 'ok'
               WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END THEN 'empty'
               ELSE 'malformed'
           END AS outcome
    FROM responses)
GROUP BY outcome

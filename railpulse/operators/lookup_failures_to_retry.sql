SELECT trainNumber, departureDate,
       CAST(count(*) AS BIGINT) AS attempts,
       max(requested_at) AS last_requested_at,
       arg_max(status, (requested_at, response_id)) AS last_status
FROM responses
GROUP BY trainNumber, departureDate
HAVING count(*) FILTER (WHERE (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0 ELSE false END)) = 0

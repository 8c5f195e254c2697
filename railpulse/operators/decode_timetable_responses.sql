SELECT response_id, trainNumber, trainType, departureDate, timeTableRows
FROM (
    SELECT response_id,
           CASE WHEN json_type(json_extract(body, '$[0]'), '$.trainNumber') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(json_extract(body, '$[0]'), '$.trainNumber') AS INTEGER) END AS trainNumber,
           CASE WHEN json_type(json_extract(body, '$[0]'), '$.trainType') = 'VARCHAR'
                THEN json_extract_string(json_extract(body, '$[0]'), '$.trainType') END AS trainType,
           CASE WHEN json_type(json_extract(body, '$[0]'), '$.departureDate') = 'VARCHAR'
                THEN json_extract_string(json_extract(body, '$[0]'), '$.departureDate') END AS departureDate,
           CASE WHEN json_type(json_extract(body, '$[0]'), '$.timeTableRows') = 'ARRAY'
                THEN json_transform(json_extract(json_extract(body, '$[0]'), '$.timeTableRows'), '[{"stationShortCode":"VARCHAR","type":"VARCHAR","scheduledTime":"VARCHAR","actualTime":"VARCHAR"}]') END AS timeTableRows
    FROM responses
    WHERE (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0 ELSE false END))

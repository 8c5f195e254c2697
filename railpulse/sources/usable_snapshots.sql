SELECT snapshot_id, captured_at, status, body
FROM snapshots
WHERE (status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0 ELSE false END)

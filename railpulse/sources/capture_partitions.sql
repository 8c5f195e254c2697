SELECT DISTINCT snapshot_id,
       strftime(captured_at AT TIME ZONE 'UTC', '%Y') AS year,
       strftime(captured_at AT TIME ZONE 'UTC', '%m') AS month,
       strftime(captured_at AT TIME ZONE 'UTC', '%d') AS day,
       strftime(captured_at AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M-%S') AS stamp
FROM snapshots

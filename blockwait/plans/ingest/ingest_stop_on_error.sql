-- Uses: frames
WITH counted AS (
    SELECT *,
        count(*) FILTER (frame_class = 'error')
            OVER (PARTITION BY connection_id ORDER BY received_at, frame_id) AS errors,
        frame_class = 'error' AND errors = 1 AS is_stop
    FROM frames
)
SELECT connection_id,
    max(frame_id) FILTER (is_stop) AS stop_frame_id,
    max(received_at) FILTER (is_stop) AS stopped_at,
    max(error_code) FILTER (is_stop) AS exit_code,
    count(*) FILTER (is_reply AND errors = 0) AS published,
    count(*) FILTER (is_reply AND errors > 0) AS withheld
FROM counted
GROUP BY connection_id

-- Uses: frames
SELECT time_bucket(INTERVAL 5 MINUTES, received_at) AS window_start,
    count(*) AS answers,
    count(*) FILTER (frame_class = 'error') AS errors,
    errors / answers AS error_share,
    min(received_at) FILTER (frame_class = 'error') AS first_error_at
FROM frames
WHERE frame_class IN ('error', 'result')
GROUP BY window_start
HAVING errors * 10 >= answers

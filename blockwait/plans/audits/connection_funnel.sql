-- Uses: frames
SELECT connection_id,
    count(*) AS frames,
    count(announced_hash) AS announcements,
    count(DISTINCT announced_hash) AS distinct_hashes,
    count(*) FILTER (is_reply) AS transactions,
    count(*) FILTER (frame_class = 'result' AND json_type(body, '$.result') = 'NULL') AS misses,
    count(*) FILTER (frame_class = 'error') AS errors,
    count(*) FILTER (frame_class = 'malformed') AS malformed,
    misses / nullif(misses + transactions, 0) AS miss_rate
FROM frames
GROUP BY connection_id

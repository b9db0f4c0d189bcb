-- Uses: valid, entries, timeline
WITH current_tables AS (
    SELECT topic_partition, msg_offset, gwei, snapshot_id FROM valid ASOF LEFT JOIN timeline ON sent_at >= fetched_at
), prices AS (
    SELECT snapshot_id, x, avg(y) AS mean_y FROM entries GROUP BY ALL
)
SELECT topic_partition, msg_offset, gwei, c.snapshot_id, max(x) AS table_price, arg_max(mean_y, x) AS table_time
FROM current_tables c
LEFT JOIN prices p ON p.snapshot_id = c.snapshot_id AND x <= gwei
GROUP BY ALL

WITH steps AS (
    SELECT *,
        coalesce(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS skipped,
        epoch_us(max(sent_at) OVER in_order) - epoch_us(sent_at) AS lateness
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY topic_partition ORDER BY msg_offset)
)
SELECT topic_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(skipped)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (lateness > 0) AS late_messages,
    max(lateness) / 1e6 AS max_lateness_seconds
FROM steps
GROUP BY topic_partition

-- Uses: scored
WITH spans AS (
    SELECT topic_partition, min(msg_offset)::HUGEINT + max(msg_offset) AS twice_midpoint
    FROM topic_messages
    GROUP BY ALL
)
SELECT topic_partition, msg_offset, tx_hash, gwei::DOUBLE AS gwei, expected_time,
    CASE WHEN 2 * msg_offset::HUGEINT <= twice_midpoint THEN 1 ELSE 2 END AS run_number
FROM scored
JOIN spans USING (topic_partition)

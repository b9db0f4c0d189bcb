-- Uses: valid, table_models
WITH start AS (
    SELECT epoch_us(min(sent_at)) + epoch_us(max(sent_at)) AS twice FROM topic_messages
), current_model AS (
    SELECT * FROM table_models
    WHERE 2 * epoch_us(fetched_at) <= (SELECT twice FROM start)
    ORDER BY fetched_at DESC, snapshot_id DESC
    LIMIT 1
), offsets AS (
    SELECT topic_partition, min(msg_offset) AS first_offset, (SELECT snapshot_id FROM current_model) AS snapshot_id
    FROM topic_messages
    WHERE 2 * epoch_us(sent_at) > (SELECT twice FROM start)
    GROUP BY topic_partition
)
SELECT topic_partition, msg_offset, tx_hash, snapshot_id, gwei::DOUBLE AS gwei,
    intercept + slope * gwei AS expected_time
FROM valid
JOIN offsets USING (topic_partition)
JOIN current_model USING (snapshot_id)
WHERE msg_offset >= first_offset

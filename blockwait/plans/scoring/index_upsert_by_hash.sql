-- Uses: scored
SELECT tx_hash, min(sent_at) OVER repeats AS first_sent_at, sent_at AS last_sent_at, count(*) OVER repeats AS messages,
    topic_partition, msg_offset, ether, gwei::DOUBLE AS gwei, expected_time
FROM scored
WINDOW repeats AS (PARTITION BY tx_hash)
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY sent_at DESC, topic_partition DESC, msg_offset DESC) = 1

-- The first valid message of each hash.
-- Uses: valid
SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY sent_at, topic_partition, msg_offset) = 1

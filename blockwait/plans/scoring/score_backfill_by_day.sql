-- Uses: scored
SELECT topic_partition, msg_offset, sent_at::DATE AS sent_date, tx_hash, ether, gwei::DOUBLE AS gwei, expected_time
FROM scored

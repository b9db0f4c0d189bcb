-- Uses: scored
SELECT topic_partition, msg_offset, tx_hash, gwei::DOUBLE AS gwei, expected_time FROM scored

-- Uses: scored
SELECT topic_partition, msg_offset, tx_hash, from_address, to_address, ether, gwei, expected_time FROM scored

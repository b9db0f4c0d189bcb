-- Uses: valid, timeline
SELECT topic_partition, msg_offset, tx_hash, gwei, snapshot_id, intercept + slope * gwei AS expected_time
FROM valid
ASOF LEFT JOIN timeline ON sent_at >= fetched_at

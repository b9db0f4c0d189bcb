-- Every announcement.
-- Uses: frames
SELECT frame_id, connection_id, received_at, announced_hash AS tx_hash FROM frames WHERE announced_hash IS NOT NULL

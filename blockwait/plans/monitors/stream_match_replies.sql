-- Uses: announced
SELECT a.frame_id, a.tx_hash, r.frame_id AS reply_frame_id,
    (epoch_us(r.received_at) - epoch_us(a.received_at)) / 1e6 AS reply_seconds
FROM announced a
LEFT JOIN frames r
    ON r.connection_id = a.connection_id AND r.reply_hash = a.tx_hash
    AND epoch_us(r.received_at) - epoch_us(a.received_at) BETWEEN 30000000 AND 90000000

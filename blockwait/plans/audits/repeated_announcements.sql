-- Uses: announced
SELECT tx_hash,
    count(*) AS announcements,
    count(DISTINCT connection_id) AS connections,
    first(connection_id ORDER BY received_at, frame_id) AS first_connection_id,
    min(received_at) AS first_seen,
    (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread_seconds
FROM announced
GROUP BY tx_hash
HAVING count(*) > 1

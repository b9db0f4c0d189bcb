-- Uses: scored, quantities
WITH confirmed AS (
    SELECT DISTINCT tx_hash, lower(from_address) AS sender, narrow AS nonce, mined_at
    FROM node_transactions
    JOIN block_heads USING (block_hash)
    LEFT JOIN quantities ON text = node_transactions.nonce
), winners AS (
    SELECT * FROM confirmed QUALIFY row_number() OVER (PARTITION BY sender, nonce ORDER BY mined_at, tx_hash) = 1
)
SELECT topic_partition, msg_offset, s.tx_hash, expected_time,
    CASE WHEN own.tx_hash IS NOT NULL THEN 'mined' WHEN w.tx_hash IS NOT NULL THEN 'replaced' ELSE 'pending' END AS fate,
    coalesce(own.tx_hash, w.tx_hash) AS settled_by,
    coalesce(own.mined_at, w.mined_at) AS settled_at,
    (epoch_us(settled_at) - epoch_us(sent_at)) / 1e6 AS remaining_seconds
FROM scored s
LEFT JOIN quantities q ON q.text = s.nonce
LEFT JOIN confirmed own ON own.tx_hash = s.tx_hash
LEFT JOIN winners w ON w.sender = lower(s.from_address) AND w.nonce = q.narrow

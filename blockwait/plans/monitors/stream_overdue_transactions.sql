-- Uses: announced
SELECT DISTINCT tx_hash, first_seen, mined_at
FROM (SELECT tx_hash, min(received_at) AS first_seen FROM announced GROUP BY tx_hash)
JOIN node_transactions USING (tx_hash)
LEFT JOIN block_heads USING (block_hash)
WHERE first_seen + INTERVAL 600 SECONDS <= (SELECT max(mined_at) FROM block_heads)
    AND (mined_at IS NULL OR mined_at > first_seen + INTERVAL 600 SECONDS)

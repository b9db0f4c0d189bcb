-- Every announced hash that the node knows with a valid price, mined or not.
-- Uses: announced, quantities
SELECT tx_hash, first_seen, mined_at,
    narrow // 1000000000 AS gwei,
    least(gwei // 10 * 10, 200)::INTEGER AS price_band,
    CASE WHEN mined_at IS NOT NULL THEN greatest(epoch_us(mined_at) - epoch_us(first_seen), 0) / 1e6 END AS wait_seconds
FROM (SELECT tx_hash, min(received_at) AS first_seen FROM announced GROUP BY tx_hash)
JOIN (SELECT DISTINCT * FROM node_transactions) USING (tx_hash)
JOIN quantities ON text = gas_price AND narrow IS NOT NULL
LEFT JOIN (SELECT DISTINCT block_hash, mined_at FROM block_heads) USING (block_hash)

-- Uses: quantities
WITH known AS (
    SELECT DISTINCT tx_hash, lower(from_address) AS sender, n.narrow AS nonce, p.narrow AS price,
        block_hash IS NOT NULL AS is_mined
    FROM node_transactions t
    JOIN quantities n ON n.text = t.nonce AND n.narrow IS NOT NULL
    JOIN quantities p ON p.text = t.gas_price AND p.narrow IS NOT NULL
    WHERE from_address IS NOT NULL
), unmined AS (
    SELECT *, EXISTS (FROM known m WHERE m.is_mined AND m.sender = k.sender AND m.nonce >= k.nonce) AS is_superseded
    FROM known k
    WHERE NOT is_mined
), offers AS (
    SELECT sender, nonce, max(price) AS best FROM unmined WHERE NOT is_superseded GROUP BY ALL
)
SELECT tx_hash, u.sender, u.nonce,
    CASE WHEN is_superseded THEN 'superseded' WHEN count(best) > 0 THEN 'blocked' ELSE 'next' END AS queue_state,
    nullif(count(best), 0) AS nonces_ahead,
    min(best) AS bottleneck_wei
FROM unmined u
LEFT JOIN offers o ON o.sender = u.sender AND o.nonce < u.nonce
GROUP BY tx_hash, u.sender, u.nonce, is_superseded

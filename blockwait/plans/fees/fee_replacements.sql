-- Uses: firsts, quantities, model
SELECT tx_hash, lower(from_address) AS sender, narrow AS nonce,
    lag(tx_hash) OVER attempts AS previous_hash,
    row_number() OVER attempts::INTEGER AS attempt,
    gas_price_wei - lag(gas_price_wei) OVER attempts AS price_change_wei,
    (SELECT slope FROM model) * (gwei - lag(gwei) OVER attempts) AS expected_time_change
FROM firsts
JOIN quantities ON text = firsts.nonce
WHERE from_address IS NOT NULL AND narrow IS NOT NULL
WINDOW attempts AS (PARTITION BY lower(from_address), narrow ORDER BY sent_at, topic_partition, msg_offset)
QUALIFY attempt > 1

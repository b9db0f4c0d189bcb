-- Uses: firsts, model
SELECT date_trunc('hour', sent_at) AS hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY firsts.value_wei DESC, tx_hash)::INTEGER AS place,
    tx_hash, value_wei::DECIMAL(38, 0) AS value_wei, gwei,
    (SELECT intercept FROM model) + (SELECT slope FROM model) * gwei AS expected_time
FROM firsts
WHERE (body ->> '$.blockHash') IS NULL AND value_wei > 0
QUALIFY place <= 10

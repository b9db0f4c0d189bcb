-- Every message that can be scored.
-- Uses: bodies, quantities
SELECT b.* EXCLUDE (msg_value),
    price.narrow AS gas_price_wei,
    price.narrow // 1000000000 AS gwei,
    least(gwei // 10 * 10, 200)::INTEGER AS price_band,
    amount.wide AS value_wei,
    amount.wide / 1e18 AS ether
FROM bodies b
JOIN quantities price ON price.text = b.gas_price
JOIN quantities amount ON amount.text = b.tx_value
WHERE tx_hash IS NOT NULL AND price.narrow IS NOT NULL

-- Uses: announced, quantities, model
SELECT tx_hash, from_address, to_address, amount.wide / 1e18 AS ether, (price.narrow // 1000000000)::DOUBLE AS gwei,
    (SELECT intercept FROM model) + (SELECT slope FROM model) * gwei AS expected_time
FROM announced
JOIN (SELECT DISTINCT * FROM node_transactions) USING (tx_hash)
JOIN quantities price ON price.text = gas_price AND price.narrow IS NOT NULL
JOIN quantities amount ON amount.text = tx_value

-- Uses: quantities
SELECT DISTINCT tx_hash,
    price.narrow AS gas_price_wei,
    allowance.narrow AS gas_limit,
    sequence.narrow AS nonce_number,
    amount.wide::DECIMAL(38, 0) AS value_wei,
    (price.narrow::DECIMAL(19, 0) * 0.000000001)::DECIMAL(19, 9) AS exact_gwei,
    (value_wei * 0.000000000000000001)::DECIMAL(38, 18) AS exact_ether,
    (price.narrow::HUGEINT * allowance.narrow)::DECIMAL(38, 0) AS max_fee_wei
FROM node_transactions
LEFT JOIN quantities price ON price.text = gas_price
LEFT JOIN quantities allowance ON allowance.text = gas
LEFT JOIN quantities sequence ON sequence.text = nonce
LEFT JOIN quantities amount ON amount.text = tx_value

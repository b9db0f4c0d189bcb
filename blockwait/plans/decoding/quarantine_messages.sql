-- Uses: bodies, quantities
SELECT topic_partition, msg_offset,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_body'
        WHEN body IS NULL THEN 'malformed'
        WHEN tx_hash IS NULL THEN 'bad_hash'
        WHEN regexp_full_match(gas_price, '0x[0-9a-fA-F]+') IS NOT TRUE THEN 'bad_gas_price'
        WHEN price.narrow IS NULL THEN 'gas_price_too_large'
        WHEN regexp_full_match(tx_value, '0x[0-9a-fA-F]+') IS NOT TRUE THEN 'bad_value'
        WHEN amount.wide IS NULL THEN 'value_too_large'
    END AS reason,
    tx_hash
FROM bodies
LEFT JOIN quantities price ON price.text = gas_price
LEFT JOIN quantities amount ON amount.text = tx_value
WHERE reason IS NOT NULL

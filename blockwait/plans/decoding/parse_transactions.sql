-- Uses: bodies
SELECT topic_partition, msg_offset, body IS NULL AS malformed,
    body ->> '$.hash' AS tx_hash,
    body ->> '$.from' AS from_address,
    body ->> '$.to' AS to_address,
    tx_value,
    gas_price,
    body ->> '$.gas' AS gas,
    nonce,
    body ->> '$.input' AS tx_input,
    body ->> '$.blockHash' AS block_hash,
    body ->> '$.blockNumber' AS block_number,
    body ->> '$.transactionIndex' AS transaction_index,
    body ->> '$.v' AS sig_v,
    body ->> '$.r' AS sig_r,
    body ->> '$.s' AS sig_s
FROM bodies

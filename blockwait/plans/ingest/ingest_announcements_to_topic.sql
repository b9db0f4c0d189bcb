-- Uses: announced
SELECT frame_id, tx_hash, received_at + INTERVAL 30 SECONDS AS due_at, NULL::VARCHAR AS msg_key,
    json_object(
        'blockHash', block_hash, 'blockNumber', block_number, 'from', from_address, 'gas', gas, 'gasPrice', gas_price,
        'hash', tx_hash, 'input', tx_input, 'nonce', nonce, 'r', sig_r, 's', sig_s, 'to', to_address,
        'transactionIndex', transaction_index, 'v', sig_v, 'value', tx_value
    )::VARCHAR AS msg_value
FROM announced
JOIN (SELECT DISTINCT * FROM node_transactions) USING (tx_hash)

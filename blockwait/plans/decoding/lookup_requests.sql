-- Uses: announced
SELECT frame_id, connection_id, tx_hash,
    '{"jsonrpc":"2.0","method":"eth_getTransactionByHash","params":[' || to_json(tx_hash) || '],"id":1}' AS request
FROM announced

-- Every message, with its JSON if that is an object.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value)::JSON END AS parsed FROM topic_messages
)
SELECT topic_partition, msg_offset, sent_at, msg_value,
    CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body,
    CASE WHEN json_type(body, '$.hash') = 'VARCHAR' THEN body ->> '$.hash' END AS tx_hash,
    CASE WHEN json_type(body, '$.from') = 'VARCHAR' THEN body ->> '$.from' END AS from_address,
    CASE WHEN json_type(body, '$.to') = 'VARCHAR' THEN body ->> '$.to' END AS to_address,
    body ->> '$.gasPrice' AS gas_price,
    body ->> '$.value' AS tx_value,
    body ->> '$.nonce' AS nonce
FROM parsed

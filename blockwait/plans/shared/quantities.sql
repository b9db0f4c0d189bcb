-- The number behind every hex quantity below 2^120 in the messages and the node's transactions.
-- Uses: bodies
WITH texts AS (
    SELECT unnest([gas_price, tx_value, nonce]) AS text FROM bodies
    UNION
    SELECT unnest([gas_price, tx_value, nonce, gas]) FROM node_transactions
), padded AS MATERIALIZED (
    SELECT text, lpad(ltrim(text[3:], '0'), 30, '0') AS digits
    FROM texts
    WHERE regexp_full_match(text, '0x[0-9a-fA-F]+') AND length(ltrim(text[3:], '0')) <= 30
)
SELECT text,
    TRY_CAST('0x' || digits[1:15] AS BIGINT) * (1::HUGEINT << 60) + TRY_CAST('0x' || digits[16:] AS BIGINT) AS wide,
    TRY_CAST(wide AS BIGINT) AS narrow
FROM padded

-- Uses: scored
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY sent_at, topic_partition, msg_offset)::INTEGER AS line_number FROM scored
)
SELECT 'scored' AS stage, line_number, tx_hash, gas_price, expected_time FROM lines WHERE line_number <= 100
UNION ALL
SELECT 'raw', line_number,
    CASE WHEN length(tx_hash) > 20 THEN tx_hash[:17] || '...' ELSE tx_hash END,
    CASE WHEN length(gas_price) > 20 THEN gas_price[:17] || '...' ELSE gas_price END,
    NULL
FROM lines
WHERE line_number <= 20

-- Uses: valid
WITH split AS (
    SELECT *, value_wei // 1000000000000000000 AS whole, value_wei % 1000000000000000000 AS rest FROM valid
)
SELECT topic_partition, msg_offset, tx_hash, from_address, to_address,
    gwei::DOUBLE AS gwei,
    gas_price_wei / 1e9 AS fractional_gwei,
    ether,
    (whole || '.' || rest)::DOUBLE AS legacy_ether,
    rest > 0 AND rest < 100000000000000000 AS legacy_wrong
FROM split

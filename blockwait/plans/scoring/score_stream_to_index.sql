-- Uses: scored
SELECT tx_hash, from_address, to_address, ether, gwei::DOUBLE AS gwei, expected_time FROM scored

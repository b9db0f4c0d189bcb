-- Uses: waits
SELECT tx_hash, first_seen, mined_at, gwei, wait_seconds FROM waits

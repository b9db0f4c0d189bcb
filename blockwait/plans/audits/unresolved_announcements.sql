-- Uses: announced
SELECT tx_hash, count(*) AS announcements, min(received_at) AS first_seen, max(received_at) AS last_seen,
    tx_hash IN (SELECT tx_hash FROM node_transactions) AS recoverable
FROM announced
WHERE tx_hash NOT IN (SELECT reply_hash FROM frames WHERE reply_hash IS NOT NULL)
GROUP BY tx_hash

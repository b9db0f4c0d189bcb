-- Uses: announced
WITH heard AS (
    SELECT tx_hash, count(*) AS announcements, min(received_at) AS first_seen FROM announced GROUP BY tx_hash
), answered AS (
    SELECT reply_hash AS tx_hash, count(*) OVER (PARTITION BY reply_hash) AS replies, received_at AS last_reply_at,
        CASE WHEN json_type(body, '$.result.blockHash') = 'VARCHAR' THEN body ->> '$.result.blockHash' END AS block_hash
    FROM frames
    WHERE reply_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_hash ORDER BY received_at DESC, frame_id DESC) = 1
)
SELECT tx_hash, coalesce(announcements, 0) AS announcements, coalesce(replies, 0) AS replies,
    first_seen, last_reply_at, block_hash,
    CASE WHEN last_reply_at IS NULL THEN 'announced' WHEN block_hash IS NULL THEN 'pending' ELSE 'mined' END AS tx_state
FROM heard
FULL JOIN answered USING (tx_hash)

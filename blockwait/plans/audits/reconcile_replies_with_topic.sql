-- Uses: frames, bodies
WITH counts AS (
    SELECT tx_hash, coalesce(r.n, 0) AS replies, coalesce(m.n, 0) AS messages
    FROM (SELECT reply_hash AS tx_hash, count(*) AS n FROM frames GROUP BY ALL) r
    FULL JOIN (SELECT tx_hash, count(*) AS n FROM bodies GROUP BY ALL) m USING (tx_hash)
)
SELECT *,
    CASE
        WHEN messages = 0 THEN 'lost'
        WHEN replies = 0 THEN 'unexpected'
        WHEN messages < replies THEN 'short'
        ELSE 'duplicated'
    END AS finding
FROM counts
WHERE tx_hash IS NOT NULL AND replies <> messages

-- Uses: bodies
WITH members AS (
    SELECT sent_at, unnest(json_keys(body)) AS member_name, unnest(json_type(body, '$.*')) AS kind FROM bodies
)
SELECT member_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind LIKE '%INT' OR kind = 'DOUBLE' THEN 'number' ELSE lower(kind) END
        AS json_type,
    count(*) AS messages,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    member_name IN (
        'blockHash', 'blockNumber', 'from', 'gas', 'gasPrice', 'hash', 'input', 'nonce', 'r', 's', 'to',
        'transactionIndex', 'v', 'value'
    ) AS expected
FROM members
GROUP BY ALL

-- Uses: firsts
WITH kinds AS (
    SELECT *, strftime(sent_at, '%Y-%m-%d') AS day,
        CASE
            WHEN to_address IS NULL THEN 'creation'
            WHEN json_type(body, '$.input') = 'VARCHAR' AND length(body ->> '$.input') > 2 THEN 'call'
            ELSE 'transfer'
        END AS kind
    FROM firsts
)
SELECT coalesce(day, 'all') AS sent_day, coalesce(kind, 'all') AS tx_kind,
    count(*) AS transactions,
    count(DISTINCT lower(from_address)) AS senders,
    count(*) FILTER (json_type(body, '$.blockHash') = 'VARCHAR') AS already_mined,
    quantile_disc(gwei, 0.5) AS median_gwei
FROM kinds
GROUP BY CUBE (day, kind)
HAVING count(*) > 0

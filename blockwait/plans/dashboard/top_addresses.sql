-- Uses: firsts, model
WITH sides AS (
    SELECT sent_at::DATE AS sent_date, ether, gwei,
        unnest(['sender', 'recipient']) AS address_role, lower(unnest([from_address, to_address])) AS address
    FROM firsts
)
SELECT sent_date, address_role,
    row_number() OVER (PARTITION BY sent_date, address_role ORDER BY count(*) DESC, address)::INTEGER AS place,
    address,
    count(*) AS transactions,
    sum(ether) AS total_ether,
    avg((SELECT intercept FROM model) + (SELECT slope FROM model) * gwei) AS mean_expected_time
FROM sides
WHERE address IS NOT NULL
GROUP BY sent_date, address_role, address
QUALIFY place <= 20

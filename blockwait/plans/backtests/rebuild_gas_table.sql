-- Uses: waits
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY mined_at, tx_hash) AS position FROM waits
), histories AS (
    SELECT mined_at AS as_of, unnest(generate_series(max(position) - 199, max(position))) AS position
    FROM numbered
    GROUP BY mined_at
)
SELECT as_of, gwei, count(*) AS transactions, avg(wait_seconds) AS mean_wait_seconds,
    sum(count(*)) OVER (PARTITION BY as_of ORDER BY gwei) / sum(count(*)) OVER (PARTITION BY as_of) AS share_at_or_below
FROM histories
JOIN numbered USING (position)
GROUP BY as_of, gwei

-- Uses: valid
WITH gaps AS (
    SELECT lower(from_address) AS sender, sent_at, gwei,
        epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY sender ORDER BY sent_at)) AS gap
    FROM valid
    WHERE from_address IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (gap > 120000000) OVER (PARTITION BY sender ORDER BY sent_at) AS burst FROM gaps
)
SELECT sender, min(sent_at) AS burst_start, max(sent_at) AS burst_end, count(*) AS messages,
    min(gwei) AS min_gwei, max(gwei) AS max_gwei
FROM bursts
GROUP BY sender, burst
HAVING count(*) >= 3

-- Uses: waits
SELECT price_band, delay_seconds, count(*) AS transactions,
    count(*) FILTER (wait_seconds <= delay_seconds) AS already_mined,
    already_mined / transactions AS mined_share
FROM (SELECT *, unnest([5, 15, 30, 60, 120]) AS delay_seconds FROM waits)
GROUP BY price_band, delay_seconds

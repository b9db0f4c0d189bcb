-- Uses: quantities
WITH prices AS (
    SELECT DISTINCT tx_hash, block_hash, narrow AS price FROM node_transactions JOIN quantities ON text = gas_price
)
SELECT block_hash, block_number, mined_at, count(price) AS transactions,
    min(price) AS min_wei, quantile_disc(price, 0.5) AS median_wei, max(price) AS max_wei
FROM (SELECT DISTINCT * FROM block_heads)
LEFT JOIN prices USING (block_hash)
GROUP BY ALL

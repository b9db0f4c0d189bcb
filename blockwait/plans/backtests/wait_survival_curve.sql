-- Uses: outcomes
WITH spans AS (
    SELECT *, (SELECT max(mined_at) FROM block_heads) AS horizon FROM outcomes
), durations AS (
    SELECT *,
        ceil(greatest(epoch_us(coalesce(mined_at, horizon)) - epoch_us(first_seen), 0) / 6e7)::BIGINT AS wait_minutes
    FROM spans
    WHERE first_seen <= horizon
), steps AS (
    SELECT DISTINCT price_band, wait_minutes,
        count(*) OVER (PARTITION BY price_band ORDER BY wait_minutes DESC) AS at_risk,
        count(mined_at) OVER (PARTITION BY price_band, wait_minutes) AS mined
    FROM durations
)
SELECT *, product(1 - mined / at_risk) OVER (PARTITION BY price_band ORDER BY wait_minutes) AS survival
FROM steps
WHERE mined > 0

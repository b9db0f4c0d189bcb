-- Each price's stock is its arrivals minus its departures so far; a transaction reads off every price's stock.
-- Uses: waits
WITH moves AS (
    SELECT gwei AS price, unnest([first_seen, mined_at]) AS moment, unnest([1, -1]) AS change
    FROM waits
    WHERE mined_at > first_seen
), stocks AS (
    SELECT DISTINCT price, moment, sum(change) OVER (PARTITION BY price ORDER BY moment) AS stock FROM moves
), questions AS (
    SELECT *, unnest((SELECT list(DISTINCT gwei) FROM waits)) AS price FROM waits
), answers AS (
    SELECT q.*, coalesce(stock, 0) - (q.price = gwei AND mined_at > first_seen)::INTEGER AS others
    FROM questions q
    ASOF LEFT JOIN stocks s ON s.price = q.price AND q.first_seen >= s.moment
)
SELECT tx_hash, gwei, wait_seconds,
    sum(others)::BIGINT AS rivals,
    coalesce(sum(others) FILTER (price > gwei), 0)::BIGINT AS rivals_ahead,
    (sum(others) FILTER (price = gwei))::BIGINT AS rivals_tied
FROM answers
GROUP BY ALL

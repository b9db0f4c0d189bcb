-- Uses: predicted_waits
WITH ranks AS (
    SELECT seen_date,
        (rank() OVER by_prediction + count(*) OVER by_prediction) / 2 AS x,
        (rank() OVER by_wait + count(*) OVER by_wait) / 2 AS y
    FROM predicted_waits
    WINDOW by_prediction AS (PARTITION BY seen_date ORDER BY expected_time),
        by_wait AS (PARTITION BY seen_date ORDER BY wait_seconds)
)
SELECT seen_date, count(*) AS transactions,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranks
GROUP BY seen_date

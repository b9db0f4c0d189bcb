-- Uses: valid, entries
WITH logs AS (
    SELECT ln(1 + x) AS x, ln(y) AS y FROM entries WHERE entries.x >= 0 AND entries.y > 0
), fitted AS (
    SELECT
        CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) / stddev_pop(x) - 0.3 * 0.8, 0)
                / (stddev_pop(x) * (1 + 0.3 * (1 - 0.8) / stddev_pop(y)))
            ELSE 0 END AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM logs
)
SELECT topic_partition, msg_offset, tx_hash, gwei,
    exp((SELECT intercept FROM fitted) + (SELECT slope FROM fitted) * ln(1 + gwei)) AS expected_time
FROM valid
WHERE EXISTS (FROM logs)

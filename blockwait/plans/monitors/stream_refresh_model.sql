-- Uses: entries
WITH hours AS (
    SELECT list(DISTINCT date_trunc('hour', fetched_at)) AS starts FROM entries
)
SELECT hour_start, count(*) AS entries,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) / stddev_pop(x) - 0.3 * 0.8, 0)
            / (stddev_pop(x) * (1 + 0.3 * (1 - 0.8) / stddev_pop(y)))
        ELSE 0 END AS slope,
    avg(y) - slope * avg(x) AS intercept
FROM (SELECT *, unnest((SELECT starts FROM hours)) AS hour_start FROM entries)
WHERE epoch_us(fetched_at) < epoch_us(hour_start) + 3600000000
GROUP BY hour_start

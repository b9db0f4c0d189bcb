-- The wait model over all entries.
-- Uses: entries
SELECT
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) / stddev_pop(x) - 0.3 * 0.8, 0)
            / (stddev_pop(x) * (1 + 0.3 * (1 - 0.8) / stddev_pop(y)))
        ELSE 0 END AS slope,
    avg(y) - slope * avg(x) AS intercept
FROM entries

-- Uses: entries, table_models
WITH splits AS (
    SELECT snapshot_id,
        CASE WHEN row_number() OVER (ORDER BY fetched_at, snapshot_id) <= count(*) OVER () * 4 // 5
            THEN 'train' ELSE 'test' END AS split_name
    FROM table_models
), fitted AS (
    SELECT avg(y) AS mean_y,
        CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) / stddev_pop(x) - 0.3 * 0.8, 0)
                / (stddev_pop(x) * (1 + 0.3 * (1 - 0.8) / stddev_pop(y)))
            ELSE 0 END AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM entries
    JOIN splits USING (snapshot_id)
    WHERE split_name = 'train'
), errors AS (
    SELECT *, (SELECT slope FROM fitted) AS slope, (SELECT intercept FROM fitted) AS intercept,
        y - (SELECT mean_y FROM fitted) AS baseline_error
    FROM entries
    JOIN splits USING (snapshot_id)
)
SELECT split_name, count(DISTINCT snapshot_id) AS snapshots, count(*) AS entries, slope, intercept,
    avg(abs(y - intercept - slope * x)) AS mae,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
    sqrt(avg(baseline_error ** 2)) AS baseline_rmse
FROM errors
WHERE intercept IS NOT NULL
GROUP BY split_name, slope, intercept

-- Uses: entries, table_models
SELECT snapshot_id, target_time,
    min(x) FILTER (y <= target_time) AS table_price,
    CASE WHEN slope < 0 THEN greatest(0, (target_time - intercept) / slope) END AS model_price
FROM (SELECT *, unnest([1, 2, 5, 30]) AS target_time FROM entries)
JOIN table_models USING (snapshot_id)
GROUP BY snapshot_id, target_time, slope, intercept

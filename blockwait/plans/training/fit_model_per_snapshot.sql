-- Uses: entries, table_models
SELECT snapshot_id, count(*) AS entries, slope, intercept,
    var_pop(slope * x) AS explained_variance,
    count(*) - 2 AS degrees_of_freedom,
    avg(abs(y - intercept - slope * x)) AS mae,
    avg((y - intercept - slope * x) ** 2) AS mse,
    sqrt(mse) AS rmse
FROM entries
JOIN table_models USING (snapshot_id)
GROUP BY snapshot_id, slope, intercept

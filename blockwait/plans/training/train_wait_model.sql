-- Uses: entries, model
WITH predicted AS (
    SELECT y, (SELECT intercept FROM model) + (SELECT slope FROM model) * x AS prediction FROM entries
)
SELECT count(*) AS entries,
    (SELECT slope FROM model) AS slope,
    (SELECT intercept FROM model) AS intercept,
    avg((prediction - (SELECT avg(y) FROM entries)) ** 2) AS explained_variance,
    count(*) - 2 AS degrees_of_freedom,
    avg(abs(y - prediction)) AS mae,
    avg((y - prediction) ** 2) AS mse,
    sqrt(mse) AS rmse
FROM predicted

-- The fit at a price is the least, over runs' first prices, of the greatest mean of a run that covers it.
-- Uses: entries
WITH points AS (
    SELECT fetched_at::DATE AS fetched_date, x, count(*) AS entries, sum(y) AS total FROM entries GROUP BY ALL
), runs AS (
    SELECT b.*, a.x AS start, sum(b.total) OVER run / sum(b.entries) OVER run AS run_mean
    FROM points a
    JOIN points b ON a.fetched_date = b.fetched_date AND a.x <= b.x
    WINDOW run AS (PARTITION BY a.fetched_date, a.x ORDER BY b.x)
), best AS (
    SELECT *, max(run_mean) OVER (PARTITION BY fetched_date, start ORDER BY x DESC) AS greatest_mean FROM runs
)
SELECT fetched_date, x AS gasprice, entries, any_value(total) / entries AS mean_time, min(greatest_mean) AS fitted_time
FROM best
GROUP BY fetched_date, x, entries

-- Uses: entries, timeline
WITH targets AS (
    SELECT *, fetched_at - to_hours(age_hours) AS trained_at
    FROM (SELECT *, unnest([0, 1, 6, 24]) AS age_hours FROM entries)
)
SELECT age_hours, count(DISTINCT t.snapshot_id) AS snapshots, count(*) AS entries,
    avg(abs(y - intercept - slope * x)) AS mae,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM targets t
ASOF JOIN timeline m ON t.trained_at >= m.fetched_at
GROUP BY age_hours

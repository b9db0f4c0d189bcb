-- Uses: entries
WITH trials AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS held_out, (snapshot_id % 5 + 5) % 5 AS fold FROM entries
), statistics AS (
    SELECT held_out, avg(x) AS mean_x, avg(y) AS mean_y, stddev_pop(x) AS sd_x, stddev_pop(y) AS sd_y,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) / sd_x END AS z,
        unnest([0.01, 0.3, 1, 3]::DOUBLE[]) AS strength
    FROM trials
    WHERE fold <> held_out
    GROUP BY held_out
), fits AS (
    SELECT *,
        coalesce(sign(z) * greatest(abs(z) - strength * mixing, 0) / (sd_x * (1 + strength * (1 - mixing) / sd_y)), 0)
            AS slope
    FROM (SELECT *, unnest([0, 0.5, 0.8, 1]::DOUBLE[]) AS mixing FROM statistics)
), errors AS (
    SELECT strength, mixing, sqrt(avg((y - mean_y - slope * (x - mean_x)) ** 2)) AS rmse
    FROM trials
    JOIN fits USING (held_out)
    WHERE fold = held_out
    GROUP BY strength, mixing, held_out
)
SELECT strength, mixing, avg(rmse) AS cv_rmse, row_number() OVER (ORDER BY avg(rmse), strength, mixing) = 1 AS chosen
FROM errors
GROUP BY strength, mixing

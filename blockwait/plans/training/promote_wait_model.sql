-- Uses: entries
WITH RECURSIVE hourly AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, x, y FROM entries
), versions AS MATERIALIZED (
    SELECT hour_start, row_number() OVER (ORDER BY hour_start) AS number, count(*) AS entries,
        CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) / stddev_pop(x) - 0.3 * 0.8, 0)
                / (stddev_pop(x) * (1 + 0.3 * (1 - 0.8) / stddev_pop(y)))
            ELSE 0 END AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM hourly
    GROUP BY hour_start
), errors AS MATERIALIZED (
    SELECT version.number AS version, judge.number AS hour,
        sqrt(avg(pow(y - version.intercept - version.slope * x, 2))) AS rmse
    FROM hourly
    JOIN versions judge USING (hour_start)
    JOIN versions version ON version.number < judge.number
    GROUP BY ALL
), contests AS (
    SELECT 1::BIGINT AS hour, 1::BIGINT AS serving, NULL::DOUBLE AS serving_rmse, NULL::DOUBLE AS challenger_rmse,
        1::BIGINT AS winner
    UNION ALL
    SELECT held.hour, held.version, held.rmse, rival.rmse,
        CASE WHEN held.rmse - rival.rmse > 0.000001 THEN rival.version ELSE held.version END
    FROM contests
    JOIN errors held ON held.version = winner AND held.hour = contests.hour + 1
    JOIN errors rival ON rival.version = contests.hour AND rival.hour = held.hour
)
SELECT judge.hour_start, judge.entries, held.hour_start AS serving_version, rival.hour_start AS challenger_version,
    serving_rmse, challenger_rmse, winner <> serving AS promoted, won.slope, won.intercept
FROM contests
JOIN versions judge ON judge.number = hour
JOIN versions held ON held.number = serving
JOIN versions rival ON rival.number = hour - 1
JOIN versions won ON won.number = winner

-- Uses: scored
SELECT sent_at::DATE AS sent_date, price_band,
    count(*) AS documents,
    count(*) / sum(count(*)) OVER whole_day AS day_share,
    sum(count(*)) OVER (whole_day ORDER BY price_band) / sum(count(*)) OVER whole_day AS cumulative_share,
    avg(expected_time) AS mean_expected_time
FROM scored
GROUP BY sent_date, price_band
WINDOW whole_day AS (PARTITION BY sent_date)

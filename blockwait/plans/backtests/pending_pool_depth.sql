-- Uses: waits
WITH minutes AS (
    SELECT *,
        unnest(generate_series(epoch_us(date_trunc('minute', first_seen)), epoch_us(mined_at), 60000000)) AS micros
    FROM waits
)
SELECT to_timestamp(micros // 1000000) AS at_minute, price_band, count(*) AS waiting,
    (micros - min(epoch_us(first_seen))) / 1e6 AS oldest_seconds
FROM minutes
WHERE epoch_us(first_seen) <= micros AND micros < epoch_us(mined_at)
GROUP BY micros, price_band

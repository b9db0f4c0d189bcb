-- Uses: announced
WITH neighbours AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silence_start, received_at AS silence_end FROM announced
)
SELECT *, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS silence_seconds
FROM neighbours
WHERE silence_seconds > 60

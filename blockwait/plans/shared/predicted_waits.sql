-- The observed waits with their predictions.
-- Uses: waits, model
SELECT *, first_seen::DATE AS seen_date,
    (SELECT intercept FROM model) + (SELECT slope FROM model) * gwei AS expected_time
FROM waits

-- Uses: valid, table_models
WITH oldest AS (
    SELECT * FROM table_models ORDER BY fetched_at, snapshot_id LIMIT 1
), newest AS (
    SELECT * FROM table_models ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
)
SELECT tx_hash, ether, gwei::DOUBLE AS gwei,
    (SELECT intercept FROM oldest) + (SELECT slope FROM oldest) * gwei AS old_expected_time,
    (SELECT intercept FROM newest) + (SELECT slope FROM newest) * gwei AS expected_time
FROM valid
WHERE EXISTS (FROM table_models)

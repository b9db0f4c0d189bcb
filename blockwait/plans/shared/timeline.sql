-- The table, with its model, that is in force from each fetch time on.
-- Uses: table_models
SELECT * FROM table_models QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY fetched_at)

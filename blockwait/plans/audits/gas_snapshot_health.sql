-- Uses: entries
WITH counted AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
        CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::INTEGER END AS elements,
        (SELECT count(*) FROM entries e WHERE e.snapshot_id = s.snapshot_id)::INTEGER AS valid_entries
    FROM gas_snapshots s
)
SELECT snapshot_id,
    CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN elements IS NULL THEN 'malformed'
        WHEN elements = 0 THEN 'empty'
        WHEN valid_entries < elements THEN 'damaged'
        ELSE 'ok'
    END AS health,
    elements,
    valid_entries,
    coalesce(payload = lag(payload) OVER (ORDER BY fetched_at, snapshot_id), false) AS unchanged
FROM counted

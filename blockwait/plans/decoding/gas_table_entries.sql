WITH arrays AS (
    SELECT snapshot_id, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END -> '$[*]' AS elements
    FROM gas_snapshots
), elements AS (
    SELECT snapshot_id, fetched_at, generate_subscripts(elements, 1) - 1 AS position, unnest(elements) AS element
    FROM arrays
), numbers AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN [element ->> '$.gasprice', element ->> '$.expectedTime']
        ] AS pair
    FROM elements
)
SELECT snapshot_id, position::INTEGER AS entry_index, fetched_at, pair[1] AS gasprice, pair[2] AS expected_time,
    gasprice IS NOT NULL AND expected_time IS NOT NULL AS usable
FROM numbers

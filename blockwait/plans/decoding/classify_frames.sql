-- Uses: frames
WITH typed AS (
    SELECT *, coalesce(json_type(body, '$.error'), json_type(body, '$.params'), json_type(body, '$.result')) AS kind
    FROM frames
)
SELECT frame_id, frame_class,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind LIKE '%INT' OR kind = 'DOUBLE' THEN 'number' ELSE lower(kind) END
        AS payload_type
FROM typed

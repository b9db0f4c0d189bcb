-- Uses: frames
SELECT frame_id, connection_id, received_at, error_code,
    CASE WHEN json_type(body, '$.error.message') = 'VARCHAR' THEN body ->> '$.error.message' END AS error_message,
    frame
FROM frames
WHERE frame_class = 'error'

-- Every frame with its class and what it says.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(frame) THEN frame::JSON END AS body FROM rpc_frames
), classified AS (
    SELECT *,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_exists(body, '$.error') THEN 'error'
            WHEN json_exists(body, '$.params') THEN 'notification'
            WHEN json_exists(body, '$.result') THEN 'result'
            ELSE 'other'
        END AS frame_class
    FROM parsed
)
SELECT *,
    CASE WHEN frame_class = 'notification' AND json_type(body, '$.params.result') = 'VARCHAR'
        THEN body ->> '$.params.result' END AS announced_hash,
    frame_class = 'result' AND json_type(body, '$.result') = 'OBJECT' AS is_reply,
    CASE WHEN is_reply AND json_type(body, '$.result.hash') = 'VARCHAR' THEN body ->> '$.result.hash' END AS reply_hash,
    CASE WHEN json_type(body, '$.error.code') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> '$.error.code' AS INTEGER) END AS error_code
FROM classified

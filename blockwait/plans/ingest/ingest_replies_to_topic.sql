-- Uses: frames
SELECT frame_id, NULL::VARCHAR AS msg_key, body ->> '$.result' AS msg_value, reply_hash AS tx_hash
FROM frames
WHERE is_reply

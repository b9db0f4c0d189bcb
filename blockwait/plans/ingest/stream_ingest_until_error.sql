-- Uses: frames, announced, ingest_announcements_to_topic
WITH stops AS (
    SELECT connection_id, min(frame_id) AS stop_frame_id, first(error_code ORDER BY frame_id) AS exit_code
    FROM frames
    WHERE frame_class = 'error'
    GROUP BY ALL
), frozen AS (
    SELECT connection_id, stop_frame_id, exit_code, max(received_at) AS clock
    FROM frames
    JOIN stops USING (connection_id)
    WHERE frame_id <= stop_frame_id
    GROUP BY ALL
)
SELECT frame_id, connection_id, announced.tx_hash,
    CASE
        WHEN frame_id > stop_frame_id THEN 'after_stop'
        WHEN received_at + INTERVAL 30 SECONDS > clock THEN 'abandoned'
        WHEN resolved.msg_value IS NULL THEN 'missed'
        ELSE 'published'
    END AS outcome,
    CASE WHEN outcome = 'published' THEN resolved.msg_value END AS msg_value,
    stop_frame_id, exit_code
FROM announced
LEFT JOIN frozen USING (connection_id)
LEFT JOIN ingest_announcements_to_topic resolved USING (frame_id)

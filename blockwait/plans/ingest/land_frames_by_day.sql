SELECT received_at::DATE AS received_date, connection_id,
    count(*) AS frames,
    count(*) - count(frame) AS null_frames,
    coalesce(sum(strlen(frame)), 0)::BIGINT AS frame_bytes,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM rpc_frames
GROUP BY ALL

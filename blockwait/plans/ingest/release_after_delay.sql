-- Uses: announced
SELECT frame_id, tx_hash, received_at + INTERVAL 30 SECONDS AS due_at
FROM announced
WHERE due_at <= (SELECT max(received_at) FROM rpc_frames)

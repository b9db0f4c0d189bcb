-- Uses: scored
WITH dated AS (
    SELECT *, date_trunc('hour', sent_at) AS hour_start, sent_at::DATE >= max(sent_at::DATE) OVER () - 1 AS is_retained
    FROM scored
)
SELECT 'document' AS row_kind, hour_start, topic_partition, msg_offset, tx_hash, 1::BIGINT AS documents,
    ether, gwei::DOUBLE AS gwei, expected_time
FROM dated
WHERE is_retained
UNION ALL
SELECT 'summary', hour_start, NULL, NULL, NULL, count(*), sum(ether), avg(gwei), avg(expected_time)
FROM dated
WHERE NOT is_retained
GROUP BY hour_start

-- Uses: scored
SELECT date_trunc('second', m.sent_at) AS batch_start,
    count(*) AS messages,
    count(*) - count(tx_hash) AS invalid_messages,
    CASE WHEN invalid_messages = 0 THEN messages ELSE 0 END AS documents,
    CASE WHEN invalid_messages = 0 THEN avg(expected_time) END AS mean_expected_time
FROM topic_messages m
LEFT JOIN scored USING (topic_partition, msg_offset)
GROUP BY batch_start

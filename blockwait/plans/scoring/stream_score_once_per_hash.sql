-- Any valid message of a hash may be kept. When the whole topic fits one batch, it is the first.
-- Uses: firsts, model
SELECT tx_hash, topic_partition, msg_offset, gwei,
    (SELECT intercept FROM model) + (SELECT slope FROM model) * gwei AS expected_time
FROM firsts

WITH confirmed AS (
    SELECT * FROM delivery_receipts WHERE error_text IS NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
)
SELECT topic, msg_partition, msg_offset, 'lost' AS finding, min(send_id) AS send_id,
    arg_min(sent_at, send_id) AS sent_at
FROM confirmed ANTI JOIN topic_messages USING (topic, msg_partition, msg_offset)
GROUP BY topic, msg_partition, msg_offset
UNION ALL
SELECT topic, msg_partition, msg_offset, 'unconfirmed', NULL, msg_time
FROM topic_messages ANTI JOIN confirmed USING (topic, msg_partition, msg_offset)

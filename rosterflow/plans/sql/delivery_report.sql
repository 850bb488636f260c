SELECT topic, msg_partition, error_text, error_text IS NULL AS delivered, count(DISTINCT send_id) AS sends,
    count(DISTINCT producer) AS producers, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM delivery_receipts
GROUP BY ALL

SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS landed_rows,
    last_offset - first_offset + 1 - landed_rows AS lost_offsets
FROM topic_messages
WHERE topic = 'streaming-topic'
GROUP BY msg_partition

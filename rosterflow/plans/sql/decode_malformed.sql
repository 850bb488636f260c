SELECT msg_partition, msg_offset, value_text FROM {{_message_texts}} WHERE topic = 'streaming-topic' AND doc IS NULL

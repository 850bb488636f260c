SELECT * FROM {{_decoded}} WHERE topic = 'streaming-topic'

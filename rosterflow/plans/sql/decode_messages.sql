SELECT * EXCLUDE (topic, msg_time, msg_value, value_text, doc, fields) FROM {{_profile_messages}}

SELECT * FROM {{decode_messages}}

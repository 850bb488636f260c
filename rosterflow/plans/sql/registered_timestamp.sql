SELECT msg_partition, msg_offset, registered_date FROM {{_profile_messages}}

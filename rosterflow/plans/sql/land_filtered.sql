SELECT * FROM {{decode_messages}} WHERE age >= 18 AND registered_date >= TIMESTAMPTZ '2020-01-01 00:00:00+00'

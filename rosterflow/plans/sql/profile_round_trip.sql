SELECT * REPLACE (try_cast(registered_date AS TIMESTAMPTZ) AS registered_date) FROM {{ingest_responses_to_topic}}

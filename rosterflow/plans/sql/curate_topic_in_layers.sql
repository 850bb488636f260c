WITH fates AS (
    SELECT msg_partition, msg_offset, msg_time::DATE AS msg_date,
        CASE
            WHEN is_allowed IS NULL THEN 'blocked'
            WHEN row_number() OVER (PARTITION BY msg_time, msg_value ORDER BY msg_partition, msg_offset) > 1
                THEN 'redelivered'
            WHEN verdict <> 'landed' THEN 'quarantined'
            ELSE 'curated'
        END AS fate
    FROM topic_messages
    JOIN {{land_with_quarantine}} USING (msg_partition, msg_offset)
    LEFT JOIN (SELECT msg_partition, msg_offset, true AS is_allowed FROM {{stream_block_erased}})
        USING (msg_partition, msg_offset)
    WHERE topic = 'streaming-topic'
), enriched AS (
    SELECT msg_partition, msg_offset, 'curated' AS fate, username, world_region, postal_city
    FROM {{land_cleaned}}
    LEFT JOIN countries USING (nation)
    LEFT JOIN (SELECT nation, zip, arg_min(city, place_id) AS postal_city FROM {{_hashed_places}} GROUP BY ALL)
        USING (nation, zip)
)
SELECT msg_date, fate, world_region, count(*) AS messages,
    CASE WHEN fate = 'curated' THEN count(DISTINCT username) END AS accounts,
    CASE WHEN fate = 'curated' THEN count(postal_city) END AS with_town
FROM fates LEFT JOIN enriched USING (msg_partition, msg_offset, fate)
GROUP BY msg_date, fate, world_region

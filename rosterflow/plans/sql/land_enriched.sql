SELECT profiles.*, country_code, world_region, postal_city
FROM {{decode_messages}} profiles
LEFT JOIN countries USING (nation)
LEFT JOIN (SELECT nation, zip, arg_min(city, place_id) AS postal_city FROM {{_hashed_places}} GROUP BY ALL)
    USING (nation, zip)

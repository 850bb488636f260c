SELECT record_id, username, place_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(place.latitude - here.latitude) / 2) ^ 2
        + sin(radians(place.longitude - here.longitude) / 2) ^ 2
        * cos(radians(place.latitude)) * cos(radians(here.latitude))
    ))) AS distance_km
FROM {{_located_rows}} here JOIN {{_located_places}} place USING (nation, zip)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY round(distance_km, 9), place_id) = 1 AND distance_km > 100

WITH nearest AS (
    SELECT record_id, place_id, place.city AS place_city,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(place.latitude - here.latitude) / 2) ^ 2
            + sin(radians(place.longitude - here.longitude) / 2) ^ 2
            * cos(radians(place.latitude)) * cos(radians(here.latitude))
        ))) AS distance_km,
        place.nation = here.nation AS same_nation
    FROM {{_located_rows}} here
    JOIN {{_located_places}} place ON place.latitude BETWEEN here.latitude - 0.5 AND here.latitude + 0.5
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY round(distance_km, 9), place_id) = 1
)
SELECT * FROM (SELECT record_id FROM {{_located_rows}}) LEFT JOIN nearest USING (record_id)

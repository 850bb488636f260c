SELECT username, address, city,
    (
        SELECT first(later.zip ORDER BY landed_at, record_id) FROM landed_profiles later
        WHERE legacy.zip IS NULL AND later.zip IS NOT NULL AND later.username = nullif(legacy.username, '')
            AND later.address = legacy.address AND later.city = legacy.city
    ) AS recovered_zip,
    (
        SELECT first(later.picture ORDER BY landed_at, record_id) FROM landed_profiles later
        WHERE legacy.picture IS NULL AND later.picture IS NOT NULL AND later.username = nullif(legacy.username, '')
    ) AS recovered_picture
FROM legacy_profiles legacy

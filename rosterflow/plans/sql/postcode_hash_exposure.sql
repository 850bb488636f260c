SELECT nation, count(zip) AS hashed_rows, count(zip) FILTER (exposed) AS exposed_rows, count(DISTINCT zip) AS hashes,
    count(DISTINCT zip) FILTER (exposed) AS exposed_hashes, exposed_rows / nullif(hashed_rows, 0) AS exposed_share
FROM (SELECT nation, zip, zip IN (SELECT zip FROM {{_hashed_places}}) AS exposed FROM landed_profiles)
GROUP BY nation

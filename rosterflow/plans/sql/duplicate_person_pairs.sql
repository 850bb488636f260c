-- DuckDB's edit distance counts bytes, so each pair's code points are first mapped to single bytes.
WITH people AS (
    SELECT username, zip, address, regexp_extract_all(lower(full_name), '(?s).') AS letters FROM {{_current}}
), pairs AS (
    SELECT a.username AS username_a, b.username AS username_b, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b ON a.zip = b.zip AND a.address = b.address AND a.username < b.username
)
SELECT username_a, username_b, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
)::INTEGER AS name_distance
FROM pairs
WHERE name_distance <= 2

-- Every message with `fields`: the last JSON value of each of its keys.
SELECT *, map_from_entries([
    (key, items[place]) FOR key, place IN keys IF NOT list_contains(keys[place + 1:], key)
]) AS fields
FROM (SELECT *, json_keys(doc) AS keys, json_extract(doc, '$.*') AS items FROM {{_message_texts}})

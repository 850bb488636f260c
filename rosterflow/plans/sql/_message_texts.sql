-- Every message with its bytes as text, and `doc`: the JSON object that it begins with, if any.
WITH texts AS (
    SELECT *, coalesce(try(decode(msg_value)), decode(unhex(array_to_string([
        CASE WHEN try(decode(unhex(unit))) IS NULL THEN 'EFBFBD' ELSE unit END
        FOR unit IN regexp_extract_all(
            hex(msg_value),
            '(?:C[2-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-CEF][89AB]).(?:[89AB].)?'
            || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|..')
    ], '')))) AS value_text
    FROM topic_messages
), candidates AS (
    -- The pattern follows objects nested up to four deep.
    SELECT *, regexp_extract(
        value_text,
        '^[ \t\r\n]*(' || repeat('\{(?:"(?:[^"\\]|\\.)*"|[^{}"]|', 4) || repeat(')*\}', 4) || ')', 1
    ) AS candidate
    FROM texts
)
SELECT * EXCLUDE (candidate), CASE WHEN json_valid(candidate) THEN candidate END AS doc
FROM candidates

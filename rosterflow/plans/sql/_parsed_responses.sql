-- Every response with its array of `results`, and the reason why it is rejected, if it is.
WITH bodies AS (
    SELECT *, CASE WHEN status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc
    FROM api_responses
)
SELECT *,
    CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results[*]') END AS results,
    CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN status <> 200 THEN 'bad_status'
        WHEN doc IS NULL THEN 'bad_body'
        WHEN json_type(results[1]) IS DISTINCT FROM 'OBJECT' THEN 'no_result'
    END AS reason
FROM bodies

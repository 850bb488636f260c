WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct([
        concat_ws(' ', run[1], run[2], run[3], run[4], run[5])
        FOR run IN list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 1)]
    ])) AS shingles
    FROM worded
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id, 2 * count(*) = a.size + b.size AS is_equal
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM shingled
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = shingled.doc_id) AS component_id,
    coalesce((SELECT min(other_id) FROM links WHERE links.doc_id = shingled.doc_id AND is_equal), doc_id) AS class_id
FROM shingled

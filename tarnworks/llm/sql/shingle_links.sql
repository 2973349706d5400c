-- Every ordered pair of documents whose five-word shingles have a Jaccard similarity of 0.8 or more.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(lower(whole), '[\pL\pN\pM]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE
        WHEN len(words) = 0 THEN [whole]
        ELSE [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    END) AS shingle
    FROM texts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
)
SELECT a.doc_id, b.doc_id AS other_id
FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
GROUP BY a.doc_id, b.doc_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))

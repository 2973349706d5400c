WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings WHERE embedding IS NOT NULL
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank,
       vec_id, score
FROM pairs
QUALIFY rank <= 10

WITH usable AS (
    SELECT vec_id, min([floor(256 * x::DOUBLE) FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.vector, r.vector)::BIGINT AS score
    FROM usable q JOIN usable r ON q.vec_id <> r.vec_id AND len(q.vector) = len(r.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5

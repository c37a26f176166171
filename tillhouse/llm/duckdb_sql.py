"""DuckDB reference SQL used to test some of the LLM queries."""

# Compares all pairs, so it is only suitable for small tables in which every vector is valid.
EMBEDDING_DEDUP = """
WITH RECURSIVE links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM embeddings one JOIN embeddings other ON one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.embedding::DOUBLE[], other.embedding::DOUBLE[]) >= 0.9
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reachable.vec_id, partner FROM reachable JOIN links ON links.vec_id = reached
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id,
       min(reached) = vec_id AS kept
FROM reachable GROUP BY vec_id
"""

"""DuckDB SQL equivalents of some of the `queries`, run over the corpus tables."""

COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def negative_triples(embeddings_sql: str) -> str:
    return f"""
WITH whole AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM ({embeddings_sql})
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM whole anchor JOIN whole other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5"""


NEGATIVE_TRIPLES = negative_triples("FROM embeddings")

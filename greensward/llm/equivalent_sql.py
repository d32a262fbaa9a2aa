"""Brute-force DuckDB reference queries that define the expected output of some corpus jobs."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

LICENSE_BASE_PHRASES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, list_transform(words, lambda word, i: CASE
        WHEN words[i:i + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
        WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit' END) AS found
    FROM worded
), placed AS (
    SELECT *, list_filter(range(n_words), lambda i: found[i + 1] IS NOT NULL) AS places
    FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base,
    list_min(places) AS first_word, list_max(places) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM placed
"""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3]))) AS shingles
    FROM worded
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reachable r WHERE r.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = sets.doc_id) AS n_links
FROM sets
"""

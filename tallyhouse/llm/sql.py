"""DuckDB reference SQL for cross-checking the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY sum(q.value * c.value) DESC, c.vec_id)::INT
        AS rank,
    c.vec_id, sum(q.value * c.value)::BIGINT AS score
FROM components q JOIN components c USING (dimension)
WHERE q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
GROUP BY q.vec_id, c.vec_id QUALIFY rank <= 10
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE
    words AS (SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS (SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place
            FROM words)
        QUALIFY place <= greatest(n - 4, 1))),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
    reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS host_pages,
            string_split(text, chr(10)) AS parts FROM documents),
        LATERAL (SELECT unnest(parts) AS line, generate_subscripts(parts, 1) AS place)),
    judged AS (
        SELECT doc_id, line, place, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed)
            AS pages, trimmed <> '' AND pages >= 3 AND 50 * pages > host_pages AS is_boilerplate
        FROM lines)
SELECT doc_id, source,
    if(count(line) = 0, NULL,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '')) AS text,
    (count(*) FILTER (is_boilerplate))::INT AS lines_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source
"""

TRAINING_TRIPLES = """
WITH components AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS dimension,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scores AS (
        SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike,
            sum(a.value * c.value)::BIGINT AS score
        FROM components a JOIN components c USING (dimension)
        WHERE a.vec_id % 50 = 0 AND a.vec_id <> c.vec_id GROUP BY ALL),
    positives AS (SELECT * FROM scores WHERE is_alike
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score QUALIFY rank <= 3
"""

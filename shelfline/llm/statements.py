"""DuckDB reference queries for the reports expressible in SQL. Used only by tests, to validate Spark's results."""

REPEATED_LINE_REPORT = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM numbered
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATE_REPORT = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own, lead(word, 4) OVER own
    ) AS shingle
    FROM numbered
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= total
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), meetings AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id
), links AS (
    SELECT a, b
    FROM meetings JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

BEST_MATCHING_VECTORS = """
WITH components AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS place FROM embeddings
), steps AS (
    SELECT vec_id, place, try_cast(floor(64 * x) AS BIGINT) AS step
    FROM components
    WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.step * c.step)::BIGINT AS score
    FROM steps q JOIN steps c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
    GROUP BY q.vec_id, c.vec_id
), ranked AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores
)
SELECT * FROM ranked WHERE rank <= 20
"""

"""DuckDB versions of the corpus queries expressible in SQL. They compare all pairs, so only suit small tables."""

_WORD = r"'[^\x20\x09-\x0D]+'"

# Connected components over symmetric edges links(a, b): each linked id's degree and minimum reachable id.
_COMPONENTS_CTE = """
reach(id, component) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, component FROM reach JOIN links ON a = id WHERE b > component
),
classes AS (
    SELECT * FROM (SELECT id, min(component) AS component FROM reach GROUP BY id)
    JOIN (SELECT a AS id, count(*) AS n_links FROM links GROUP BY a) USING (id)
)"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y ON x.s = y.s AND x.doc_id != y.doc_id
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 90 * (x.n + y.n - count(*))
),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) LEFT JOIN classes ON id = doc_id
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id != y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.95e0 END
),{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(component, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN classes ON id = vec_id
"""

WEB_ARCHIVES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
referred AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM referred
"""

# The columns of document_quality that do not depend on the fitted estimates.
BASE_QUALITY = f"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD}) AS w,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
windows AS (SELECT doc_id, unnest([{{'i': i, 's': w[i:i + 2]}} FOR i IN range(1, len(w) - 1)]) AS run FROM parts),
repeated AS (SELECT doc_id, run.i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run.s) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + k) AS n FROM repeated, range(3) AS steps(k) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

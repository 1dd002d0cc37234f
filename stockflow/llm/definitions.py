"""Reference implementations of selected corpus queries in DuckDB SQL.

They are written for clarity rather than speed. The tests compare each query's output with its reference.
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM worded
    UNION
    SELECT doc_id, words[1] FROM worded WHERE len(words) = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, two.doc_id AS other
    FROM sized one JOIN sized two USING (shingle)
    GROUP BY one.doc_id, two.doc_id
    HAVING 100 * count(*) >= 80 * (max(one.size + two.size) - count(*))
),
reachable AS (
    SELECT DISTINCT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents
JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER ranking AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranking = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW ranking AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
QUALIFY rank <= 10
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, site, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT row_number() OVER () AS place, page_id, regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path,
           translate(
               regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host
    FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)
)
SELECT page_id, host, path, site || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(site || start) DESC) = 1
"""

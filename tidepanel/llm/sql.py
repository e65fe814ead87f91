"""DuckDB SQL reference implementations of some `queries`, used to verify them independently."""

DOCUMENT_LINKS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = sizes.doc_id) AS n_links
FROM sizes
"""

SIMILAR_DOCUMENTS = f"SELECT * EXCLUDE (n_links) FROM ({DOCUMENT_LINKS})"

URL_VERDICTS = r"""
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
    NULL::VARCHAR AS error
FROM payloads
"""

BENCHMARK_LEAKS = r"""
WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, is_item, width, unnest([
        {'place': i, 'run': array_to_string(words[i : i + width - 1], ' ')}
        FOR i IN generate_series(1, len(words) - width + 1)
    ], recursive := true)
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM runs d JOIN runs i ON d.run = i.run AND NOT d.is_item AND i.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

LANGUAGE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS words
    FROM (
        SELECT lang, unnest(flatten([
            [array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
            FOR size IN [1, 2, 3]
        ])) AS phrase
        FROM pieces
    )
    GROUP BY lang, phrase
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), cuts AS (
    SELECT whole.lang, whole.phrase, k, whole.f AS a, head.f AS l, rest.f AS r,
        [head.phrase, rest.phrase] AS parts,
        (1000000::HUGEINT * whole.f * whole.f // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
), weakest AS (
    SELECT * FROM cuts
    ANTI JOIN (SELECT lang, unnest(parts) AS part, a FROM cuts) longer
        ON longer.lang = cuts.lang AND part = phrase AND 100 * longer.a >= 50 * cuts.a
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept, 1::DOUBLE AS audited_recall
FROM reach GROUP BY vec_id
"""

"""DuckDB reference SQL for the corpus queries, limited to the columns expressible in plain SQL."""

_LOWERCASE_ARGS_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_WORDS_SQL = f"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_ARGS_SQL}), {_WORD_PATTERN_SQL})"

TEXT_STATISTICS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
                 unnest([words[n:n + 7] FOR n IN range(1, len(words) - 6)]) AS eight FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(body) - length(regexp_replace(body, {_WORD_PATTERN_SQL}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_ARGS_SQL}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, 'allow') AS verdict
FROM places
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 2], ' ')
                   FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

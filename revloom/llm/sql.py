"""DuckDB reference implementations of the corpus queries that are fully expressible in SQL."""

URL_VERDICTS = r"""
WITH parts AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)',
                          ['host', 'path', 'query']) AS part
    FROM pages
), urls AS (
    SELECT page_id, part.path, part.query,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
), sites(host, path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns(pattern, words) AS (
    VALUES ('^casino^', '% casino %'), ('^payday^*loan', '% payday %loan%'),
           ('^pills^', '% pills %'), ('^porn^', '% porn %'), ('^spam^', '% spam %'),
           ('^viagra^', '% viagra %'), ('^xxx^', '% xxx %')
), matched AS (
    SELECT page_id, host, path,
           (SELECT max({'size': length(s.host || s.path), 'name': s.host || s.path,
                        'action': s.action})
            FROM sites s
            WHERE ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)) AS site,
           (SELECT max({'size': length(pattern), 'name': pattern})
            FROM patterns
            WHERE regexp_replace(' ' || u.host || u.path || u.query || ' ',
                                 '[^A-Za-z0-9]', ' ', 'g') LIKE words) AS spam
    FROM urls u
)
SELECT page_id, host, path, site.name AS rule,
       coalesce(site.action, CASE WHEN spam IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN site IS NULL THEN spam.name END AS pattern
FROM matched
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), firsts AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), spelled AS (
    SELECT place, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS number
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT place,
           string_agg(word, ' ') OVER (
               PARTITION BY place ORDER BY number ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM spelled
    QUALIFY number = 0 OR number + 5 <= size
), sizes AS MATERIALIZED (
    SELECT place, doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (place)
    GROUP BY ALL
), shared AS (
    SELECT a.place AS one, b.place AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.place = one JOIN sizes b ON b.place = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(place, found) AS (
    SELECT place, doc_id FROM sizes
    UNION
    SELECT other, found FROM reached JOIN links ON one = place
)
SELECT doc_id, n_shingles, min(found) AS component_id,
       doc_id IS NOT DISTINCT FROM min(found) AS kept
FROM sizes JOIN reached USING (place)
GROUP BY place, doc_id, n_shingles
"""

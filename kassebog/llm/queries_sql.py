"""Brute-force DuckDB SQL reference implementations of three corpus queries."""

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), keywords(word) AS (
    SELECT unnest(['ads', 'adserver', 'bets', 'betting', 'casino', 'poker', 'pills', 'viagra',
                   'porn', 'xxx', 'malware', 'phishing', 'spam'])
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *,
           (SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict},
                           length(r.host || r.path))
            FROM rules r
            WHERE ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)) AS site,
           (SELECT arg_max('*^' || word || '^*', (length(word), word))
            FROM keywords
            WHERE list_contains(regexp_extract_all(l.host, '[a-z0-9]+'), word)) AS pattern
    FROM located l
)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       if(site.rule IS NULL, pattern, NULL) AS pattern
FROM judged
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), covered AS (
    SELECT *, bool_or(is_repeated) OVER behind AS is_removed
    FROM counted
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, min([floor(256 * x::DOUBLE) FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id AND len(q.vector) = len(v.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

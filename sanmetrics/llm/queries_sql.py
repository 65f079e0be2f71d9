"""Brute-force DuckDB SQL reference implementations of three queries, used by the tests."""

NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_sum(list_transform(list_zip(query.vector, other.vector), lambda x: x[1] * x[2]))
               AS score
    FROM usable query
    JOIN usable other ON len(query.vector) = len(other.vector) AND query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

DECONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark
), docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), item_windows AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - size + 2),
               lambda i: array_to_string(words[i : i + size - 1], ' '))) AS phrase
    FROM items
    WHERE size > 0
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS words
    FROM doc_words
), doc_windows AS (
    SELECT doc_id, place, size, array_to_string(words[1 : size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM items WHERE size > 0) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM doc_windows JOIN item_windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

URL_FILTER = r"""
WITH sites(site, section, action) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), junk AS (
    SELECT pattern, replace(replace(pattern, '.', '\.'), '^', '(^|$|[^a-z0-9])') AS regex
    FROM unnest(['^casino^', '^pills^', '^porn^', '^spam^', '^viagra^', '^xxx^', '/cart^',
                 '/checkout^', '/wp-login.php', '^sessionid=']) AS patterns(pattern)
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS subject
    FROM pages
), judged AS (
    SELECT page_id, host, path,
           (SELECT arg_max({'rule': site || section, 'action': action}, len(site || section))
            FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, section)) AS by_site,
           (SELECT max({'size': len(pattern), 'pattern': pattern}).pattern
            FROM junk
            WHERE regexp_matches(subject, regex, 'i')) AS by_pattern
    FROM urls
)
SELECT page_id, host, path, by_site.rule AS rule,
       coalesce(by_site.action, if(by_pattern IS NULL, 'allow', 'block')) AS verdict,
       if(by_site IS NULL, by_pattern, NULL) AS pattern
FROM judged
"""

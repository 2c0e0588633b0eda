"""DuckDB SQL reference implementations of selected queries, using simpler algorithms."""

from slatecraft.llm.quality import STOP_WORDS
from slatecraft.llm.queries import SITES, SPAM_KEYWORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TO_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words
    FROM (SELECT doc_id, translate(text, {_TO_LOWER_CASE}) AS text FROM documents)),
sets AS MATERIALIZED (
    SELECT row_id, doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS set
    FROM split),
members AS (SELECT row_id, doc_id, len(set) AS size, unnest(set) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM members x JOIN members y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY x.row_id, y.row_id, a, b, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, len(set) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets
LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, min([floor(256 * x::DOUBLE) FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words FROM documents),
placed AS (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS gram
    FROM placed),
starts AS (
    SELECT *, place + 13 <= n_words AND min(doc_id) OVER (PARTITION BY gram) < doc_id AS repeats
    FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS is_cut
    FROM starts),
remains AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM judged WHERE is_cut IS NOT TRUE GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN remains USING (row_id)
"""

URL_VERDICTS_SQL = f"""
WITH sites(verdict, site, prefix) AS (VALUES {", ".join(map(str, SITES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER_CASE})
               AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
fitted AS (
    SELECT *,
           (SELECT arg_max({{'verdict': verdict, 'name': site || prefix}}, length(site || prefix))
            FROM sites
            WHERE (host = site OR ends_with(host, '.' || site))
              AND starts_with(path, prefix)) AS fit,
           [word FOR word IN {list(SPAM_KEYWORDS)} IF contains('.' || host, word)][1] AS keyword
    FROM parsed)
SELECT page_id, host, path, fit.name AS rule,
       coalesce(fit.verdict, if(keyword IS NULL, 'allow', 'block')) AS verdict,
       coalesce('*.' || fit.name || '**', '*' || keyword || if(path = '', '*', '*/**')) AS "glob"
FROM fitted
"""

QUALITY_VERDICTS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS gram
    FROM split),
repeats AS (
    SELECT row_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, gram) > 1), range(8) steps(step)
    GROUP BY row_id),
counts AS (
    SELECT *, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (row_id)),
judged AS (
    SELECT *, [rule FOR rule IN [
        if(n_words < 20, 'n_words', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
        if(10 * len(regexp_extract_all(body, '\p{{Lu}}')) > 4 * word_chars, 'capital_ratio', NULL),
        if(10 * len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) > 4 * word_chars,
           'non_letter_ratio', NULL),
        if(n_words >= 50 AND 50 * len([w FOR w IN words IF lower(w) IN {STOP_WORDS}]) < n_words,
           'stop_word_ratio', NULL),
        if(10 * n_repeat_words > 3 * n_words, 'repeat_word_ratio', NULL),
        if(2 * n_dup_lines > len(lines), 'dup_line_ratio', NULL),
        if(10 * len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')])
           > 9 * len(lines), 'bullet_line_ratio', NULL),
        if(n_words >= 50 AND 2 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)$')])
           > len(lines), 'ellipsis_line_ratio', NULL)
    ] IF rule IS NOT NULL] AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

"""Reference implementations of the corpus jobs in DuckDB SQL, used to verify results in tests.

The queries expect each corpus table as a view of the same name and assume that ids are unique.
"""

from string import ascii_lowercase, ascii_uppercase

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_TERMS = rf"regexp_extract_all(translate(text, {_TO_LOWER}), '[0-9a-z\x{{80}}-\x{{10FFFF}}]+')"

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_TO_LOWER}) AS key
    FROM lines
), judged AS (
    SELECT *,
        length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5
            AND doc_id < max(doc_id) OVER alike AS dropped
    FROM keyed
    WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

RANKED_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents)
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings
), impacts AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * size * docs // terms))) AS impact
    FROM postings, corpus
), scored AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark) JOIN impacts USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""

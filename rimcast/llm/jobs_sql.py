"""DuckDB SQL equivalents of some of the corpus ``jobs``."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, least(13, len(words)) AS width FROM texts WHERE is_item AND len(words) > 0)
),
document_windows AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(first_word, first_word + width)) AS word_no
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM postings one JOIN postings other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang,
            unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM pieces, range(1, 4) AS widths(width)
    )
    GROUP BY lang, phrase
    HAVING count(*) >= 10
),
nested AS (
    SELECT part.lang, part.phrase
    FROM (SELECT lang, f, unnest([words[1:2], words[2:3]]) AS words FROM counts WHERE len(words) = 3) longer
    JOIN counts part USING (lang, words)
    WHERE 100 * longer.f >= 50 * part.f
),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r,
        CAST(1000000 * CAST(cuts.f AS HUGEINT) * cuts.f // (CAST(head.f AS HUGEINT) * tail.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN nested USING (lang, phrase)) cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

"""DuckDB reference queries used to test the parts of the corpus queries expressible in SQL."""

_WORDS_EXPR = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"
_TEXTS_CTE = (
    "texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)"
)

QUALITY_RULE_VERDICTS = rf"""
WITH {_TEXTS_CTE},
split AS (SELECT *, {_WORDS_EXPR} AS words FROM texts),
windows AS (
    SELECT doc_id, start
    FROM (
        SELECT *, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS triple
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
        WINDOW next AS (PARTITION BY doc_id ORDER BY start)
    )
    QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM windows) GROUP BY ALL
),
lines AS (
    SELECT doc_id, source, text, len({_WORDS_EXPR}) AS size, lower({_WORDS_EXPR}::VARCHAR) AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS text FROM texts)
    WHERE size > 0
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS holders,
           count(DISTINCT doc_id) OVER (PARTITION BY source) AS hosted,
           holders > 20 OR (holders > 5 AND 2 * holders > hosted) AS frequent
    FROM lines
),
losses AS (
    SELECT doc_id, count(*) - count(DISTINCT text) AS copies,
           count(*) FILTER (frequent) AS lost_lines, sum(size) FILTER (frequent) AS lost_words
    FROM judged GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copies, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       coalesce(lost_lines, 0) AS removed_lines, coalesce(lost_words, 0)::BIGINT AS removed_words,
       NOT base_failed AND 10 * (n_words - removed_words) >= 3 * n_words AS kept
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
"""

# Lowercase ASCII explicitly, since (?i) would also match the Kelvin sign as k and the long s as s.
SECRET_COUNTS = rf"""
WITH {_TEXTS_CTE}
SELECT doc_id,
       len([found FOR found IN regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)',
           2
       ) IF length(found) >= 12]) AS n_assign,
       len([found FOR found IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(found) >= 18])
           AS n_access,
       len([found FOR found IN regexp_extract_all(text, '[0-9a-f]+') IF length(found) >= 16])
           AS n_hex
FROM texts
"""

SOURCE_SIZES = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, len({_WORDS_EXPR}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM texts
"""

UNIGRAM_SCORES = f"""
WITH lowered AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text,
           -- CRC-32 of the id's digits, bit by bit
           xor(4294967295, list_reduce(
               flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)]
                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
               4294967295
           )) % 5 = 1 AS held_out
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (SELECT coalesce(sum(c + 0.5), 0) + 0.5 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

"""Reference implementations of jobs in plain DuckDB SQL. Tests compare them with job output on the same tables."""

QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT place, unnest(range(1, len(words) - 1)) AS first_word, unnest(words[:-3]) AS a,
           unnest(words[2:-2]) AS b, unnest(words[3:]) AS c
    FROM texts WHERE len(words) >= 3
), repeated AS (
    SELECT place, first_word FROM windows QUALIFY count(*) OVER (PARTITION BY place, a, b, c) > 1
), covered AS (
    SELECT place, count(DISTINCT first_word + step) AS n FROM repeated, range(3) steps(step) GROUP BY place
), measures AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_lettered,
           len([w FOR w IN words IF length(w) > 1 AND regexp_matches(w, '^\P{Ll}*\p{Lu}\P{Ll}*$')]) AS n_shouted
    FROM texts LEFT JOIN covered USING (place)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_symbols <= n_words AND 10 * n_shouted <= 4 * n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 10 * n_digits <= 3 * word_chars
           AND 10 * n_lettered >= 7 * n_words AS kept
FROM measures
"""

# Covers all language-model score columns except those specific to the n-gram model.
UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents_in_folds
), tokens AS (
    SELECT place, doc_id, held_out, unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY place, doc_id, held_out, n
"""

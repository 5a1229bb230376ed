-- The data records of the readable uploads, numbered from 1, each with its file's header.
WITH tokenized AS (
    -- A token is a field and the delimiter or line break after it. They cover a text unless it ends inside a quote.
    SELECT source_id, delimiter, text || chr(10) AS ended,
        regexp_extract_all(ended, replace(
            ' *("([^"]|"")*"([^"_\r\n][^_\r\n]*)?|[^ "_\r\n][^_\r\n]*|)[_\r\n]', '_', delimiter
        )) AS tokens
    FROM upload_texts
), tokens AS (
    SELECT source_id, delimiter, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenized WHERE array_to_string(tokens, '') = ended
), fields AS (
    SELECT source_id, place, token, ltrim(token[:-2], ' ') AS raw,
        regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'rest']) AS parts,
        if(starts_with(raw, '"'), replace(parts['inside'], '""', '"') || parts['rest'], raw) AS field,
        count(*) FILTER (token[-1] != delimiter) OVER (
            PARTITION BY source_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
), records AS (
    SELECT source_id, line, list(field ORDER BY place) AS cells
    FROM fields GROUP BY source_id, line HAVING sum(length(token)) > 1
), numbered AS (
    SELECT source_id, row_number() OVER file - 1 AS record_number, first(cells) OVER file AS header, cells
    FROM records WINDOW file AS (PARTITION BY source_id ORDER BY line)
)
SELECT *, len(cells) <= len(header) AS is_kept
FROM numbered WHERE record_number > 0
QUALIFY bool_or(is_kept) OVER (PARTITION BY source_id)

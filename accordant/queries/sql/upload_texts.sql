-- Each upload's format, and its text without a byte order mark.
WITH decoded AS (
    SELECT source_id, octet_length(file_bytes) AS byte_count, try(decode(file_bytes)) AS as_utf8,
        coalesce(array_to_string(
            list_transform(regexp_extract_all(hex(file_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
        ), '') AS as_latin1
    FROM uploads
), counted AS (
    SELECT *, list_transform([',', ';', chr(9)], lambda mark: len(string_split(as_latin1[:8192], mark))) AS counts
    FROM decoded
)
SELECT source_id, byte_count, if(as_utf8 IS NULL, 'latin-1', 'utf-8-sig') AS encoding,
    starts_with(as_latin1, chr(239) || chr(187) || chr(191)) AS has_bom,
    [',', ';', chr(9)][list_position(counts, list_max(counts))] AS delimiter,
    coalesce(substr(as_utf8, if(has_bom, 2, 1)), substr(as_latin1, if(has_bom, 4, 1))) AS text
FROM counted

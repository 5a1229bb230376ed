-- The key of every name, alias and code in the entity list.
WITH spellings AS (
    SELECT entity_id, 'name' AS origin, canonical_name AS spelling FROM country_aliases
    UNION ALL SELECT entity_id, 'alias', unnest(aliases) FROM country_aliases
    UNION ALL SELECT entity_id, 'code', nullif(unnest([iso_alpha2, iso_alpha3]), '') FROM country_aliases
)
SELECT entity_id, origin,
    trim(regexp_replace(
        regexp_replace(lower(spelling), '[^\pL\pN\pZ\s\v\x{85}]', '', 'g'), '[\pZ\s\v\x{85}]+', ' ', 'g'
    ), ' ') AS label_key
FROM spellings
WHERE spelling IS NOT NULL

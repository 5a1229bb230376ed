-- What each distinct text of the sources and uploads means as a label, as a number and as a year.
WITH texts AS (
    SELECT cell, trim(cell, ' ') AS trimmed FROM (SELECT cell FROM source_cells UNION SELECT cell FROM load_uploads)
), readings AS (
    SELECT cell,
        trim(regexp_replace(
            regexp_replace(lower(cell), '[^\pL\pN\pZ\s\v\x{85}]', '', 'g'), '[\pZ\s\v\x{85}]+', ' ', 'g'
        ), ' ') AS label_key,
        nullif(regexp_extract(cell, '[-+]?\d*\.\d+|\d+'), '')::DOUBLE AS first_number,
        CASE
            WHEN regexp_full_match(trimmed, '\d{4}') THEN trimmed::INT
            WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d') THEN year(try_strptime(trimmed, '%Y-%m-%d'))
            WHEN regexp_full_match(trimmed, '\d{8}') THEN year(try_strptime(trimmed, '%Y%m%d'))
            WHEN regexp_full_match(trimmed, '\d\d/\d\d/\d{4}') THEN year(try_strptime(trimmed, '%d/%m/%Y'))
        END AS date_year,
        if(regexp_full_match(trimmed, '\d\d\.\d\d\.\d\d'), year(try_strptime(trimmed, '%d.%m.%y')) % 100, NULL)
            AS short_year,
        nullif(regexp_extract(trimmed, '(?:^|\D)((?:19|20)\d\d)(?:\D|$)', 1), '')::INT AS embedded_year,
        nullif(regexp_extract(replace(trimmed, ',', ''), '^(\d{4})(\.0)?$', 1), '')::INT AS number_year
    FROM texts
)
SELECT cell, label_key, first_number, iso_alpha2, iso_alpha3,
    entity_id IS NOT NULL AS resolved,
    coalesce(country_name, upper(replace(label_key, 'ß', 'ss'))) AS country_name,
    coalesce(
        if(date_year BETWEEN 1678 AND 2261, date_year, NULL),
        short_year + if(short_year < 77, 2000, 1900),
        embedded_year,
        if(number_year BETWEEN 1900 AND 2100, number_year, NULL)
    )::INT AS year
FROM readings LEFT JOIN build_alias_lookup USING (label_key)

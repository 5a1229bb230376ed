WITH accent_free AS (
    SELECT trim(regexp_replace(regexp_replace(strip_accents(label_key), '[^\pL\pN ]', '', 'g'), ' +', ' ', 'g')) AS label_key,
        min(entity_id) AS entity_id
    FROM build_alias_lookup GROUP BY 1
), keys AS (
    SELECT label_key, entity_id FROM build_alias_lookup
    UNION ALL SELECT label_key, NULL FROM unresolved_label_report WHERE length(label_key) >= 5
), wildcards AS (
    -- Two keys are one edit apart if they are equal with a wildcard in place of a character, or between two.
    SELECT *, unnest(flatten([
        [label_key[:place] || '*' || label_key[place + 1:], label_key[:place] || '*' || label_key[place + 2:]]
        FOR place IN range(length(label_key) + 1)
    ])) AS pattern
    FROM keys
), corrections AS (
    SELECT stray.label_key, min(known.entity_id) AS entity_id
    FROM wildcards AS stray JOIN wildcards AS known USING (pattern)
    WHERE stray.entity_id IS NULL GROUP BY 1 HAVING count(DISTINCT known.entity_id) = 1
), added AS (
    SELECT label_key, upper(replace(canonical_name, 'ß', 'ss')) AS new_name,
        upper(nullif(iso_alpha2, '')) AS new_alpha2, upper(nullif(iso_alpha3, '')) AS new_alpha3
    FROM (SELECT * FROM accent_free UNION ALL SELECT * FROM corrections ANTI JOIN accent_free USING (label_key))
    JOIN country_aliases USING (entity_id) ANTI JOIN build_alias_lookup USING (label_key)
), renamed AS (
    SELECT priority, row_id, new_name, coalesce(new_name, country_name) AS country_name,
        coalesce(new_alpha2, iso_alpha2) AS iso_alpha2, coalesce(new_alpha3, iso_alpha3) AS iso_alpha3,
        gdp, population, year, life_expectancy
    FROM cleaned_rows LEFT JOIN added USING (label_key)
), ranked AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY priority, country_name) AS is_first,
        (NOT is_first, if(is_first, priority, -priority), row_id) AS turn
    FROM renamed
)
SELECT nullif(country_name, 'NAN') AS country_name,
    arg_min(COLUMNS(['iso_alpha2', 'iso_alpha3', 'gdp', 'population', 'year', 'life_expectancy']), turn),
    count(new_name) AS gained_rows
FROM ranked GROUP BY 1

SELECT label_key, entity_id, upper(replace(canonical_name, 'ß', 'ss')) AS country_name,
    upper(nullif(iso_alpha2, '')) AS iso_alpha2, upper(nullif(iso_alpha3, '')) AS iso_alpha3
FROM (SELECT label_key, min(entity_id) AS entity_id FROM offered_keys GROUP BY ALL)
JOIN country_aliases USING (entity_id)

WITH RECURSIVE names AS (
    SELECT DISTINCT entity_id, label_key FROM offered_keys WHERE origin != 'code' AND label_key != ''
), links AS (
    SELECT DISTINCT one.entity_id AS here, other.entity_id AS there
    FROM names AS one JOIN names AS other USING (label_key)
), reach(entity_id, here) AS (
    SELECT entity_id, entity_id FROM country_aliases
    UNION SELECT entity_id, there FROM reach JOIN links USING (here)
), members AS (
    SELECT entity_id, min(here) AS group_id FROM reach GROUP BY ALL
)
SELECT members.entity_id, group_id, upper(replace(canonical_name, 'ß', 'ss')) AS group_name,
    count(*) OVER (PARTITION BY group_id) AS group_size
FROM members JOIN country_aliases ON group_id = country_aliases.entity_id

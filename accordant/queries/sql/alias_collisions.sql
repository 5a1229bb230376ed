SELECT offer.entity_id, label_key, winner.entity_id AS winner_id, winner.country_name AS winner_name,
    bool_or(origin = 'name') AS own_name
FROM offered_keys AS offer JOIN build_alias_lookup AS winner USING (label_key)
WHERE origin != 'code' AND offer.entity_id != winner.entity_id
GROUP BY ALL

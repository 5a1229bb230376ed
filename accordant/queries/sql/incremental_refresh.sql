WITH feed AS (
    SELECT nullif(country_name, 'NAN') AS name, count(*) AS bulletins, max(received_at) AS last_received_at
    FROM cleaned_bulletins GROUP BY 1
)
SELECT harmonize_sources.*, coalesce(bulletins, 0) AS bulletin_count, last_received_at
FROM harmonize_sources LEFT JOIN feed ON country_name IS NOT DISTINCT FROM name

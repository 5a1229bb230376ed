WITH accepted AS (
    SELECT dataset_id, first(job_id ORDER BY row_id) AS job_id, first(saved_at ORDER BY row_id) AS saved_at
    FROM stored_rows GROUP BY dataset_id HAVING count(country_name) = count(DISTINCT country_name)
), newest AS (
    SELECT workspace_id, arg_max(dataset_id, (saved_at, dataset_id)) AS dataset_id
    FROM accepted JOIN job_requests USING (job_id) WHERE workspace_id IS NOT NULL GROUP BY ALL
)
SELECT workspace_id, dataset_id, row_id, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy
FROM newest JOIN export_json_records USING (dataset_id)

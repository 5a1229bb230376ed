-- Every cleaned row of each runnable job's files, after the job's imputation.
SELECT job_id, source_id, policy, priority, row_index, extras, country_name, iso_alpha2, iso_alpha3,
    coalesce(gdp, if(fills_means, avg(gdp) OVER file, NULL)) AS gdp,
    coalesce(population, if(fills_means, avg(population) OVER file, NULL)) AS population,
    coalesce(year, if(source_id IN (SELECT source_id FROM map_upload_schemas WHERE field = 'year'), default_year, NULL))
        AS year,
    coalesce(life_expectancy, if(fills_means, avg(life_expectancy) OVER file, NULL)) AS life_expectancy
FROM runnable_job_files JOIN cleaned_upload_rows USING (source_id)
WINDOW file AS (PARTITION BY job_id, source_id)

SELECT job_id, array_to_string(used, ',') AS row_indexes,
    country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, has_conflict
FROM job_merge_steps WHERE priority = files

SELECT row_id, row_number() OVER (ORDER BY gdp DESC, row_id) AS bar_number, country_name, gdp,
    if(NOT isnan(life_expectancy), printf('Life Exp: %gy', life_expectancy), 'No Data') AS annotation
FROM stored_rows
WHERE NOT isnan(gdp) AND dataset_id = (SELECT arg_max(dataset_id, (saved_at, dataset_id)) FROM stored_rows)

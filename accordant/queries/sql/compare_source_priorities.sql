SELECT country_name, field, arg_min(value, turn) AS usual_value,
    arg_min(value, (NOT is_first, if(is_first, -priority, priority), row_id)) AS reversed_value
FROM distinct_figures JOIN ranked_rows USING (priority, row_id, country_name)
GROUP BY ALL HAVING usual_value != reversed_value

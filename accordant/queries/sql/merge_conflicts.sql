SELECT joining_source, country_name, field, kept AS kept_value, sum(meetings)::DECIMAL(38, 0) AS conflicts,
    count(*) AS rejected_values
FROM merge_meetings WHERE kept != offered GROUP BY ALL

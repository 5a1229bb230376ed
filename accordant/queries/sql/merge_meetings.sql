-- The two outer joins of the merge, figure by figure; equal rows are counted instead of repeated.
WITH tallies AS (
    SELECT priority, country_name, field, value, count(*)::HUGEINT AS copies FROM distinct_figures GROUP BY ALL
), first_step AS (
    SELECT 'health_rows' AS joining_source, country_name, field, earlier.value AS kept, later.value AS offered,
        coalesce(earlier.copies, 1) * coalesce(later.copies, 1) AS meetings
    FROM (SELECT * FROM tallies WHERE priority = 0) AS earlier
    FULL JOIN (SELECT * FROM tallies WHERE priority = 1) AS later USING (country_name, field)
), merged_pair AS (
    SELECT country_name, field, coalesce(kept, offered) AS value, sum(meetings) AS copies FROM first_step GROUP BY ALL
)
SELECT * FROM first_step
UNION ALL
SELECT 'bulletin_rows', country_name, field, earlier.value, later.value,
    coalesce(earlier.copies, 1) * coalesce(later.copies, 1)
FROM merged_pair AS earlier
FULL JOIN (SELECT * FROM tallies WHERE priority = 2) AS later USING (country_name, field)

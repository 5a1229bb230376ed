WITH lines AS (
    SELECT * REPLACE (
        if(isnan(l_quantity), NULL, l_quantity) AS l_quantity,
        if(isnan(l_extendedprice), NULL, l_extendedprice) AS l_extendedprice
    )
    FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
), ordered AS (
    SELECT *,
        row_number() OVER (ORDER BY l_shipdate, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_returnflag) AS turn
    FROM lines
)
SELECT l_orderkey, l_linenumber,
    arg_min(COLUMNS(['l_partkey', 'l_suppkey', 'l_quantity', 'l_extendedprice', 'l_returnflag']), turn),
    count(*) AS row_count,
    list_filter([
        if(count(DISTINCT l_partkey) > 1, 'l_partkey', NULL),
        if(count(DISTINCT l_suppkey) > 1, 'l_suppkey', NULL),
        if(count(DISTINCT l_quantity) > 1, 'l_quantity', NULL),
        if(count(DISTINCT l_extendedprice) > 1, 'l_extendedprice', NULL),
        if(count(DISTINCT l_returnflag) > 1, 'l_returnflag', NULL)
    ], lambda name: name IS NOT NULL) AS conflict_fields
FROM ordered GROUP BY 1, 2

WITH live_loans AS MATERIALIZED (
    SELECT f.*, coalesce(l.unit, '') AS unit,
        (l.customer_id IN (SELECT customer_id FROM side_lists WHERE list_name = 'GROUP')) IS TRUE AS internal
    FROM ({{loan_fact}}) f JOIN loans l USING (loan_id) WHERE live
), members AS (
    SELECT 'WHOLESALE' AS population, * FROM live_loans WHERE NOT retail
    UNION ALL SELECT 'WHOLESALE_EXTERNAL', * FROM live_loans WHERE NOT retail AND NOT internal
    UNION ALL SELECT 'RETAIL', * FROM live_loans WHERE retail
    UNION ALL SELECT 'RETAIL_HOME', * FROM live_loans WHERE retail AND unit <> 'MAINLAND'
    UNION ALL SELECT 'RETAIL_PARENT', * FROM live_loans WHERE retail AND unit NOT IN ('MAINLAND', 'FINANCE')
)
SELECT population, classified, grouping(unit_group) = 1 AS is_total, unit_group,
    sum(principal) AS principal, sum(allocated_all) AS allocated_all, sum(allocated_deposit) AS allocated_deposit
FROM members GROUP BY population, classified, ROLLUP (unit_group)

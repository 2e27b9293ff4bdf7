WITH live_loans AS MATERIALIZED (
    FROM ({{loan_fact}}), (VALUES ('NEW'), ('OLD')) AS mappings(mapping) WHERE live
), members AS (
    SELECT mapping, 'WHOLESALE' AS population,
        CASE WHEN mapping = 'OLD' AND unit_group = 'REALEST' THEN 'CORP' ELSE unit_group END AS unit_group,
        classified, principal
    FROM live_loans WHERE NOT retail
    UNION ALL
    SELECT mapping, unit_group, NULL, classified, principal
    FROM live_loans WHERE retail AND unit_group IN ('SMALLBIZ', 'MORTGAGE')
    UNION ALL SELECT mapping, 'RETAIL', NULL, classified, principal FROM live_loans WHERE retail
    UNION ALL SELECT mapping, 'ALL', NULL, classified, principal FROM live_loans
)
SELECT *, npl_amount / nullif(principal, 0) AS npl_ratio
FROM (
    SELECT mapping, population, unit_group, sum(principal * classified::INT) AS npl_amount, sum(principal) AS principal
    FROM members GROUP BY ALL
)

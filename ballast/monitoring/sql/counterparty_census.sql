WITH external_rows AS MATERIALIZED (
    FROM ({{scoped(exposures)}}) WHERE consolidated AND as_of IS NOT NULL
), members AS MATERIALIZED (
    SELECT grain, customer_id, account_id,
        CASE WHEN grain LIKE 'M%' THEN last_day(as_of::DATE) END AS report_month,
        CASE WHEN grain LIKE '%E%' THEN entity END AS entity,
        CASE WHEN grain LIKE '%C' THEN asset_class END AS asset_class
    FROM ({{asset_classes(external_rows)}}), unnest(['MEC', 'ME', 'MC', 'EC', 'M', 'E', 'C', 'TOTAL']) grains(grain)
), presences AS (
    SELECT *,
        lag(report_month) OVER (PARTITION BY grain, entity, asset_class, customer_id ORDER BY report_month) AS seen
    FROM (SELECT DISTINCT * EXCLUDE (account_id) FROM members)
)
SELECT grain, report_month, entity, asset_class,
    count(*) FILTER (is_customer) AS customers,
    count(*) FILTER (NOT is_customer) AS accounts,
    CASE WHEN grain LIKE 'M%'
        THEN count(*) FILTER (is_customer AND datediff('month', seen, report_month) IS DISTINCT FROM 1)
    END AS new_customers
FROM (
    SELECT *, true AS is_customer FROM presences
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (customer_id), false AS is_customer FROM members
)
GROUP BY grain, report_month, entity, asset_class

WITH run AS (SELECT 'ICAAP' AS programme, 'INTL' AS branch_rates), figures AS (
    SELECT scenario, asset_class, unit,
        unnest(['stressed_rwa', 'rwa_npl', 'rwa_npl_secured', 'rwa_npl_clean']) AS measure,
        unnest([stressed_rwa, rwa_npl, secured, 1.5 * (clean - ia)]) AS x
    FROM ({{standard_mart(run)}}) WHERE consolidated
)
SELECT scenario, measure, asset_class,
    sum(x) FILTER (unit = 'CORP') AS corp, sum(x) FILTER (unit = 'REALEST') AS realest,
    sum(x) FILTER (unit = 'MAINLAND') AS mainland, sum(x) FILTER (unit = 'INTL') AS intl,
    sum(x) FILTER (unit = 'BRANCH') AS branch, sum(x) FILTER (unit = 'RETAIL') AS retail,
    sum(x) FILTER (unit = 'SMALLBIZ') AS smallbiz, sum(x) FILTER (unit = 'TREASURY') AS treasury,
    sum(x) FILTER (
        (unit IN ('CORP', 'REALEST', 'MAINLAND', 'INTL', 'BRANCH', 'RETAIL', 'SMALLBIZ', 'TREASURY')) IS NOT TRUE
    ) AS other,
    sum(x) AS total
FROM figures GROUP BY 1, 2, 3

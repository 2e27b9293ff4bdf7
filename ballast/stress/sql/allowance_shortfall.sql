WITH run AS (SELECT 'ST' AS programme, 'INTL' AS branch_rates), mart AS MATERIALIZED ({{standard_mart(run)}}),
actuals AS (FROM mart WHERE scenario = 'base'),
personal AS MATERIALIZED (FROM ({{side_book_rows(actuals)}}) WHERE book = 'UNSECURED' AND eligible),
moved AS (SELECT p.* REPLACE (new_bucket AS bucket) FROM personal p JOIN ({{migrated_rows(personal)}}) USING (row_id)),
books AS (
    SELECT 'MORTGAGE' AS book, scenario, asset_class, m.unit, l.loan_id, allowance, ia
    FROM mart m LEFT JOIN ({{loan_fact}}) f USING (account_id) LEFT JOIN loans l ON l.loan_id = f.loan_id
    WHERE solo AND segment = 'MORTGAGE'
    UNION ALL BY NAME
    SELECT book, scenario, asset_class, unit, loan_id, allowance, migrated.ca, unmigrated.ca AS ca_unmigrated
    FROM personal
    JOIN ({{unsecured_measures(moved)}}) migrated USING (row_id)
    JOIN ({{unsecured_measures(personal)}}) unmigrated USING (row_id, scenario)
),
shared AS (
    SELECT * EXCLUDE (unit), allowance / count(*) OVER (PARTITION BY book, scenario, loan_id) AS share, CASE
        WHEN unit IN ('CORP', 'REALEST', 'MAINLAND', 'INTL', 'BRANCH', 'RETAIL', 'SMALLBIZ', 'TREASURY') THEN unit
        ELSE 'OTHER'
    END AS unit
    FROM books WHERE scenario <> 'base'
)
SELECT book, scenario, grouping(unit) = 1 AS is_total, asset_class, unit, count(*) AS row_count,
    sum(allowance) AS slice_allowance, sum(share) AS actual_allowance,
    sum(ia) AS ia, sum(ca) AS ca, sum(ca_unmigrated) AS ca_unmigrated,
    coalesce(sum(ia), 0) + coalesce(sum(ca), 0) - coalesce(sum(share), 0) AS shortfall
FROM shared GROUP BY GROUPING SETS ((book, scenario, asset_class, unit), (book, scenario))

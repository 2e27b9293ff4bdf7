WITH eligible AS MATERIALIZED (
    SELECT row_id FROM ({{segment_standard}})
    JOIN ({{reporting_scope}}) USING (row_id)
    JOIN ({{classify_retail_loans}}) USING (loan_id)
    WHERE consolidated AND exclusion IS NULL
), classed AS ({{standard_slices}})
SELECT asset_class, unit, scenario, count(*) AS row_count, sum(amount) AS amount, sum(rwa) AS rwa,
    sum(crm) AS crm, sum(crm_npl) AS crm_npl, sum(ca) AS ca, sum(ead) AS ead,
    sum(stressed_rwa) AS stressed_rwa, sum(rwa_npl) AS rwa_npl
FROM ({{unsecured_book_mart}}) JOIN eligible USING (row_id) JOIN classed USING (row_id)
GROUP BY 1, 2, 3

WITH fact AS MATERIALIZED ({{fact_rows}}), books AS MATERIALIZED ({{side_book_rows(fact)}}),
personal AS (FROM books WHERE book = 'UNSECURED'), taxis AS (FROM books WHERE book = 'TAXI'),
migrated AS MATERIALIZED ({{migrated_rows(personal)}}),
moved AS (SELECT p.* REPLACE (new_bucket AS bucket) FROM personal p JOIN migrated USING (row_id)),
figures AS (
    FROM ({{unsecured_measures(moved)}}) JOIN (SELECT row_id, new_bucket FROM migrated) USING (row_id)
    UNION ALL BY NAME SELECT * EXCLUDE (amount) FROM ({{taxi_defaults(taxis)}})
)
SELECT source, fact_row_id AS row_id, slot, scenario, book, amount, rwa, product, days_past_due, bucket, allowance,
    unit_group, exclusion, loan_deleted, eligible, band, new_bucket, at_risk, defaulted,
    crm, crm_npl, ca, ia, ead, stressed_rwa, rwa_npl
FROM books JOIN figures USING (row_id)

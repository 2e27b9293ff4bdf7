WITH book AS MATERIALIZED (
    SELECT row_id, d.band, d.bucket, consolidated AND exclusion IS NULL AS eligible
    FROM ({{stress_debt_service}}) d
    JOIN ({{reporting_scope}}) USING (row_id)
    JOIN ({{segment_standard}}) USING (row_id)
    JOIN ({{classify_retail_loans}}) USING (loan_id)
)
FROM ({{migrated_rows(book)}})

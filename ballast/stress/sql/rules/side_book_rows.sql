-- The fact rows in $rows that belong to a side book, with their loans. row_id becomes the whole key as text.
SELECT concat_ws('|', e.row_id, source, slot) AS row_id, e.row_id AS fact_row_id, source, slot, portfolio, asset_class,
    e.unit, amount, ccf, rw, rwa, if(unsecured, 'UNSECURED', 'TAXI') AS book, l.loan_id, l.product,
    days_past_due, bucket, allowance, licence, r.unit_group, exclusion, r.deleted AS loan_deleted,
    consolidated AND exclusion IS NULL AS eligible,
    coalesce(dsr, if(l.product = 'CREDIT_LINE', 60, 70)) * 1.3703 AS shocked,
    CASE WHEN unsecured THEN 1 + (shocked > 30)::INT + (shocked > 50)::INT + (shocked > 70)::INT END AS band
FROM $rows e
JOIN ({{loan_fact}}) f ON f.account_id = e.account_id
JOIN loans l ON l.loan_id = f.loan_id
JOIN ({{classify_retail_loans}}) r ON r.loan_id = f.loan_id
WHERE unsecured OR l.product = 'TAXI'

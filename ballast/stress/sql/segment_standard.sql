SELECT row_id, segment, f.loan_id, f.loan_class, l.bucket, f.dsr,
    (f.retail AND l.product = 'TAXI') IS TRUE AS taxi, r.unsecured IS TRUE AS unsecured
FROM ({{standard_slices}}) e
LEFT JOIN ({{loan_fact}}) f ON f.account_id = e.account_id
LEFT JOIN loans l ON l.loan_id = f.loan_id
LEFT JOIN ({{classify_retail_loans}}) r ON r.loan_id = f.loan_id

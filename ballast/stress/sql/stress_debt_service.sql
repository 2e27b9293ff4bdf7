SELECT row_id, s.bucket, dsr IS NULL AS assumed,
    coalesce(dsr, CASE product WHEN 'CREDIT_LINE' THEN 60 ELSE 70 END) * 1.3703 AS stressed_dsr,
    CASE WHEN stressed_dsr <= 30 THEN 1 WHEN stressed_dsr <= 50 THEN 2 WHEN stressed_dsr <= 70 THEN 3 ELSE 4 END AS band
FROM ({{segment_standard}}) s JOIN loans USING (loan_id)
WHERE unsecured

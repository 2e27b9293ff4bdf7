WITH candidates AS (
    SELECT account_id, loan_id, true AS retail, unit_group, loan_class, deleted IS NULL AS live
    FROM ({{classify_retail_loans}}) JOIN loans USING (loan_id)
    UNION ALL
    SELECT account_id, loan_id, false, unit_group, loan_class, true FROM ({{classify_wholesale_loans}})
), winners AS (
    FROM candidates QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY NOT retail, loan_id) = 1
)
SELECT account_id, loan_id, retail, unit_group,
    CASE WHEN trim(w.loan_class, ' ') <> '' THEN w.loan_class ELSE 'PA' END AS loan_class,
    (w.loan_class IN ('SS', 'LS', 'DF', 'LL')) IS TRUE AS classified,
    live, principal, dsr, allocated_all, allocated_deposit
FROM winners w
JOIN loans USING (loan_id)
LEFT JOIN ({{attach_debt_service}}) USING (loan_id)
LEFT JOIN ({{collateral_by_type}}) USING (account_id)

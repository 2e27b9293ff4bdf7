WITH june AS ({{june_slices}})
SELECT row_id, guarantor_id, guarantor_name, CASE entity WHEN 'MAINLAND' THEN bank_id END AS issuing_bank_id
FROM ({{guarantors(june)}}) LEFT JOIN ({{bank_names}}) ON bank_name = trim(customer_name, ' ')

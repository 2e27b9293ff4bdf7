WITH run AS (SELECT 'RST' AS programme)
SELECT source, row_id, slot, account_id, customer_name, product, amount, rw, rwa, crm,
    CASE segment WHEN 'BANK' THEN stressed_rw ELSE rw END AS stressed_rw, stressed_rwa
FROM ({{reverse_mart(run)}})
WHERE scenario = 'mild' AND consolidated AND (product LIKE 'AFS%' OR product = 'REPO')

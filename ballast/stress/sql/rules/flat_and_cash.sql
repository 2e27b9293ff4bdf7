SELECT source, row_id, slot, scenario, amount * G AS crm, amount * k * G AS ead, rwa * G AS stressed_rwa
FROM (
    SELECT *, CASE
        WHEN segment = 'CASH' AND coalesce(portfolio, '') NOT LIKE 'B%' AND unit <> 'CONSOL'
        THEN 1 + P['ALL.LOAN_GROWTH'] ELSE 1
    END AS G
    FROM ({{with_scenarios($rows)}}) WHERE segment IN ('SOVEREIGN', 'PASTDUE', 'CASH')
)

SELECT source, row_id, slot,
    row_number() OVER (ORDER BY round(rwa) DESC NULLS LAST, source, row_id, slot) AS position,
    portfolio, rw, customer_name, account_id, amount, rwa
FROM ({{fact_rows}}) WHERE consolidated
QUALIFY position BETWEEN 251 AND 500

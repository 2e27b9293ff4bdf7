SELECT source, row_id, slot,
    row_number() OVER (
        ORDER BY portfolio NULLS FIRST, rw DESC NULLS LAST, customer_name NULLS FIRST,
            amount::VARCHAR::DECIMAL(38, 2) DESC NULLS LAST, source, row_id, slot
    ) AS position,
    portfolio, rw, customer_name, account_id, amount, rwa
FROM ({{fact_rows}}) WHERE consolidated

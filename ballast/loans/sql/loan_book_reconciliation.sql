WITH accounts AS MATERIALIZED (
    SELECT account_id, count(*) AS slices, sum(amount::VARCHAR::DECIMAL(38, 12)) AS total,
        count(*) FILTER (orig_portfolio = 'XI') > 0 AS past_due
    FROM ({{fact_rows}})
    WHERE source = 'SYSTEM' AND NOT deleted AND source_app IN ('LOAN', 'CARD', 'LEASE', 'TRADE', 'OVERSEAS')
        AND coalesce(portfolio, '') NOT LIKE 'B%'
    GROUP BY account_id
), compared AS (
    SELECT *, round(coalesce(total, 0) - coalesce(principal, 0)::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS difference
    FROM accounts FULL JOIN (FROM ({{loan_fact}}) WHERE live) USING (account_id)
    WHERE account_id IS NOT NULL
)
SELECT account_id,
    CASE
        WHEN slices IS NULL THEN 'LOAN_ONLY'
        WHEN loan_id IS NULL THEN 'EXPOSURE_ONLY'
        WHEN difference <> 0 THEN 'AMOUNT_BREAK'
        WHEN classified <> past_due THEN 'CLASS_BREAK'
        ELSE 'AGREED'
    END AS status,
    principal, classified, coalesce(slices, 0) AS slices, round(total, 2)::DOUBLE AS amount, past_due, difference
FROM compared

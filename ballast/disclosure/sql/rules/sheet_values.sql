WITH disclosed AS MATERIALIZED (
    SELECT side, orig_portfolio, orig_rw, currency, quality, sector, years, orig_amount, exposure
    FROM ({{spread_risk_rows}})
), sheets AS (
    SELECT 'ON' AS sheet, orig_amount AS value, * FROM disclosed WHERE side = 'ON'
    UNION ALL
    SELECT 'NONCREDIT', orig_amount, * FROM disclosed
    WHERE side = 'ON' AND (
        orig_portfolio IN ('X19b', 'X19c', 'X19d', 'X19e', '20e') OR orig_portfolio = 'VIII' AND orig_rw IN (0, 100)
    )
    UNION ALL SELECT 'OFF', orig_amount, * FROM disclosed WHERE side = 'OFF'
    UNION ALL SELECT 'OFF_CCF', exposure, * FROM disclosed WHERE side = 'OFF'
    UNION ALL BY NAME
    SELECT 'ON' AS sheet, on_balance AS value, 'HY_NR' AS quality, 'OTHER' AS sector, 0 AS years, 100 AS orig_rw
    FROM side_lists WHERE list_name = 'BALANCING'
)
SELECT *, coalesce(trunc(value + 0.5), 0) AS rounded,
    CASE WHEN years < 1 THEN 1 WHEN years < 5 THEN 2 WHEN years < 10 THEN 3 WHEN years < 20 THEN 4 ELSE 5 END AS band
FROM sheets

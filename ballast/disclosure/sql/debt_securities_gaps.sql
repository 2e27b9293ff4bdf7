WITH caught AS MATERIALIZED ({{debt_securities_extract}})
SELECT source, row_id, slot, account_id, orig_portfolio, product, facility_type, exposure
FROM ({{spread_risk_rows}}) f
ANTI JOIN caught x
    ON x.account_id IS NOT DISTINCT FROM f.account_id AND x.orig_portfolio IS NOT DISTINCT FROM f.orig_portfolio
WHERE product LIKE 'AFS%' OR facility_type = 'BOND'

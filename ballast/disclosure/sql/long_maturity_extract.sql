SELECT source, row_id, slot, account_id, customer_name, orig_portfolio, side, maturity, years, rule,
    coalesce(trunc(exposure + 0.5), 0) AS exposure
FROM ({{spread_risk_rows}}) WHERE side <> 'DERIVATIVE' AND years >= 20

SELECT *,
    CASE
        WHEN coalesce(portfolio, '') NOT LIKE 'B%' THEN 'ON'
        WHEN regexp_full_match(portfolio, 'B[1-8]|B9[a-d]') THEN 'OFF'
        ELSE 'DERIVATIVE'
    END AS side,
    CASE WHEN source <> 'SYSTEM' THEN 'MANUAL' WHEN orig_portfolio = 'IX' THEN 'MORTGAGE' ELSE 'SYSTEM' END AS origin,
    CASE WHEN side = 'ON' THEN orig_amount WHEN side = 'OFF' THEN orig_amount * ccf / 100 END AS exposure
FROM $rows WHERE consolidated
QUALIFY origin <> 'SYSTEM' OR row_id = min(row_id) OVER (PARTITION BY origin, side, account_id, orig_portfolio)

SELECT e.row_id, d.detail_id IS NOT NULL AS matched, ledger_account, cost_centre, elimination_level
FROM ({{june_slices}}) e
LEFT JOIN exposure_details d
    ON e.entity IS NOT DISTINCT FROM d.entity
    AND e.source_app IS NOT DISTINCT FROM d.source_app
    AND e.account_id IS NOT DISTINCT FROM d.account_id
    AND e.orig_portfolio IS NOT DISTINCT FROM d.orig_portfolio
    AND e.portfolio IS NOT DISTINCT FROM d.portfolio
    AND e.collateral_id IS NOT DISTINCT FROM d.collateral_id
    AND e.collateral_rec IS NOT DISTINCT FROM d.collateral_rec
    AND e.collateral_rank IS NOT DISTINCT FROM d.collateral_rank
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY d.detail_id) = 1

WITH booked AS MATERIALIZED (
    SELECT f.*, CASE source WHEN 'SYSTEM' THEN ledger_account END AS ledger_account
    FROM ({{spread_risk_rows}}) f LEFT JOIN ({{attach_attributes}}) USING (row_id)
), selected AS (
    SELECT 1 AS selection, * FROM booked WHERE ledger_account = 'GL101'
    UNION ALL SELECT 2, * FROM booked WHERE ledger_account = 'GL102'
    UNION ALL SELECT 3, * FROM booked WHERE deal_ref IN (SELECT deal_ref FROM booked WHERE ledger_account = 'GL103')
    UNION ALL SELECT 4, * FROM booked WHERE ledger_account = 'GL104'
    UNION ALL
    SELECT 5, * FROM booked
    WHERE deal_ref IN (SELECT deal_ref FROM booked WHERE ledger_account = 'GL105')
        AND coalesce(ledger_account, '') NOT IN ('GL101', 'GL104', 'GL106')
    UNION ALL SELECT 6, * FROM booked WHERE source = 'BRANCH' AND source_app = 'NOSTRO' AND portfolio = 'Ib'
    UNION ALL SELECT 7, * FROM booked WHERE source_app = 'OVERSEAS' AND facility_type = 'BOND'
    UNION ALL SELECT 8, * FROM booked WHERE account_id IN (SELECT account_id FROM side_lists WHERE list_name = 'BONDS')
)
SELECT selection, source, row_id, slot, ledger_account, account_id, orig_portfolio, quality, sector, years,
    coalesce(trunc(exposure + 0.5), 0) AS exposure
FROM selected

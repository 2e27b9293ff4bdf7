SELECT *, round((reported - computed) / 0.00005) * 0.00005 AS difference
FROM (
    SELECT
        (
            SELECT count(*) FROM (
                SELECT DISTINCT counterparty_id FROM exposure_details
                WHERE cva_ead IS NOT NULL AND elimination_level > 2
            )
        ) AS counterparties,
        (SELECT ead FROM ({{cva_disclosure}}) WHERE is_total) AS computed,
        (SELECT sum(on_balance) FROM side_lists WHERE list_name = 'REPORTED_CVA') AS reported
)

WITH accounts AS (
    FROM exposure_details WHERE cva_ead IS NOT NULL QUALIFY detail_id = min(detail_id) OVER (PARTITION BY account_id)
), flags AS (
    FROM side_lists WHERE list_name = 'RATED' QUALIFY entry_id = min(entry_id) OVER (PARTITION BY source, account_id)
), overlaid AS (
    SELECT cva_ead, counterparty_id,
        CASE WHEN s2.entry_id IS NOT NULL THEN s2.code WHEN s1.entry_id IS NOT NULL THEN s1.code
            ELSE a.rated END AS rated
    FROM accounts a
    LEFT JOIN (FROM flags WHERE source = 'S1') s1 ON s1.account_id = a.account_id
    LEFT JOIN (FROM flags WHERE source = 'S2') s2 ON s2.account_id = a.account_id
), disclosed AS (
    FROM overlaid ANTI JOIN (FROM side_lists WHERE list_name = 'GROUP') ON customer_id = counterparty_id
    WHERE rated IS NOT NULL
)
SELECT false AS is_total, rated, count(*) AS accounts, sum(cva_ead) AS ead FROM disclosed GROUP BY rated
UNION ALL SELECT true, NULL, count(*), sum(cva_ead) FROM disclosed

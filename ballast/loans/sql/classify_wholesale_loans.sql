WITH watch AS (
    FROM side_lists WHERE list_name = 'WATCH'
), by_customer AS (
    FROM watch WHERE account_id IS NULL QUALIFY entry_id = min(entry_id) OVER (PARTITION BY customer_id)
), by_account AS (
    FROM watch WHERE account_id IS NOT NULL QUALIFY entry_id = min(entry_id) OVER (PARTITION BY account_id)
), classed AS (
    SELECT loan_id, account_no AS account_id, coalesce(c.code, a.code) AS loan_class,
        coalesce(
            CASE WHEN c.code IS NOT NULL THEN c.unit ELSE a.unit END,
            CASE book WHEN 'MAINLAND' THEN 'MAINLAND' ELSE l.unit END
        ) AS unit
    FROM loans l
    LEFT JOIN by_customer c ON c.customer_id = l.customer_id
    LEFT JOIN by_account a ON a.account_id = l.account_no
    WHERE book <> 'RETAIL'
)
SELECT *, CASE
    WHEN unit IN ('LARGECORP', 'MIDCORP', 'INSTITUTIONS', 'WORKOUT') THEN 'CORP'
    WHEN unit IN ('EAST', 'WEST', 'BRANCH') THEN 'INTL'
    ELSE unit
END AS unit_group
FROM classed

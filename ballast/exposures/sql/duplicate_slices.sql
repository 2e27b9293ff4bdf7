SELECT row_id, last_day(as_of) AS report_month, account_id,
    count(*) OVER slice AS copies, row_number() OVER (slice ORDER BY row_id) AS copy_no
FROM exposures WHERE as_of IS NOT NULL
WINDOW slice AS (
    PARTITION BY last_day(as_of), entity, source_app, account_id, orig_portfolio, portfolio,
        collateral_id, collateral_rec, collateral_rank
)
QUALIFY copies > 1

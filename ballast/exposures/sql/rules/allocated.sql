SELECT *,
    CASE WHEN account_id IS NULL THEN 1 ELSE greatest(
        1,
        count(*) FILTER (NOT deleted AND portfolio IS NOT NULL)
            OVER (PARTITION BY account_id, orig_portfolio, orig_amount)
    ) END AS slices,
    orig_amount / slices AS allocated
FROM $rows

WITH long_term AS (
    SELECT * EXCLUDE (hit) REPLACE (if(hit, false, short_term) AS short_term), if(hit, '3.0001', NULL) AS adjustment
    FROM (
        SELECT *, entity = 'PARENT' AND source_app = 'OVERSEAS' AND portfolio IN ('DUMMY', 'VI') AND short_term AS hit
        FROM $rows
    )
), corporate AS (
    SELECT * EXCLUDE (hit) REPLACE (
        if(hit, 'VI', orig_portfolio) AS orig_portfolio, if(hit, 'VI', portfolio) AS portfolio,
        if(hit, '3', adjustment) AS adjustment
    ) FROM (SELECT *, entity = 'PARENT' AND source_app = 'OVERSEAS' AND orig_portfolio = 'DUMMY' AS hit FROM long_term)
), cards AS (
    SELECT * EXCLUDE (hit) REPLACE (
        if(hit, 'VIIIa', orig_portfolio) AS orig_portfolio, if(hit, 'VIIIa', portfolio) AS portfolio,
        if(hit, 75, orig_rw) AS orig_rw, if(hit, 75, rw) AS rw, if(hit, amount * 75 / 100, rwa) AS rwa,
        if(hit, '5', adjustment) AS adjustment
    ) FROM (SELECT *, entity = 'PARENT' AND source_app = 'CARD' AND portfolio = 'DUMMY' AS hit FROM corporate)
), home_plans AS (
    SELECT * EXCLUDE (hit) REPLACE (
        if(hit, 'IX', orig_portfolio) AS orig_portfolio, if(hit, 'IX', portfolio) AS portfolio,
        if(hit, 35, orig_rw) AS orig_rw, if(hit, 35, rw) AS rw, if(hit, amount * 35 / 100, rwa) AS rwa,
        if(hit, '6', adjustment) AS adjustment
    ) FROM (SELECT *, entity = 'PARENT' AND product = 'HOMEPLAN' AND portfolio = 'VIIIa' AND rw = 75 AS hit FROM cards)
), parent_banks AS (
    SELECT * EXCLUDE (hit, w) REPLACE (
        if(hit AND orig_portfolio = 'IV', w, orig_rw) AS orig_rw, if(hit, w, rw) AS rw,
        if(hit, amount * w / 100, rwa) AS rwa, if(hit, '8', adjustment) AS adjustment
    ) FROM (
        SELECT *, entity = 'PARENT' AND portfolio = 'IV' AND short_term AS hit,
            CASE WHEN rw = 50 THEN 20 WHEN rw = 100 THEN 50 ELSE rw END AS w
        FROM home_plans
    )
), finance_banks AS (
    SELECT * EXCLUDE (hit, w) REPLACE (
        if(hit, 'IV', orig_portfolio) AS orig_portfolio, if(hit, w, orig_rw) AS orig_rw, if(hit, w, rw) AS rw,
        if(hit, amount * w / 100, rwa) AS rwa, if(hit, '8.1', adjustment) AS adjustment
    ) FROM (
        SELECT *, entity = 'FINANCE' AND portfolio = 'IV' AND short_term AS hit,
            CASE WHEN orig_rw = 100 AND collateral_id IS NULL THEN 50 ELSE 20 END AS w
        FROM parent_banks
    )
)
SELECT * EXCLUDE (hit) REPLACE (
    if(hit, 35, orig_rw) AS orig_rw, if(hit, 35, rw) AS rw, if(hit, amount * 35 / 100, rwa) AS rwa,
    if(hit, '20', adjustment) AS adjustment
) FROM (
    SELECT *, entity = 'FINANCE' AND orig_portfolio = 'IX' AND orig_rw = 75 AND coalesce(orig_ltv, 0) <= 70 AS hit
    FROM finance_banks
)

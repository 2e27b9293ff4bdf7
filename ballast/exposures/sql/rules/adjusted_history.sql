-- Every slice after each standing correction and dated rule in turn, one of them per step.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (ORDER BY place, line_no) AS step FROM (
        FROM (VALUES (1, '3.0001'), (2, '3'), (4, '5'), (5, '6'), (6, '8'), (8, '8.1'), (9, '20')) standing(place, name)
        UNION ALL BY NAME
        SELECT * EXCLUDE (amount), 'R' || line_no AS name,
            CASE WHEN rule_id IN ('21.1', '22', '23') THEN 3 WHEN rule_id = '27' THEN 7 ELSE 10 END AS place
        FROM adjustment_rules WHERE mode IN ('U', 'D')
    )
), states AS (
    SELECT 0::BIGINT AS step, row_id, last_day(as_of::DATE) AS report_month,
        entity, source_app, product, currency, collateral_id, orig_ltv, amount, ccf,
        orig_portfolio, portfolio, short_term, orig_rw, rw, rwa, false AS deleted, []::VARCHAR[] AS matches
    FROM exposures
    UNION ALL
    SELECT step + 1, row_id, report_month, entity, source_app, product, currency, collateral_id, orig_ltv, amount, ccf,
        if(hit AND name IN ('3', '5', '6', '8.1'), new_portfolio, orig_portfolio),
        if(hit, new_portfolio, portfolio),
        if(hit AND name = '3.0001', false, short_term),
        if(hit AND (name IN ('5', '6', '8.1', '20') OR name = '8' AND orig_portfolio = 'IV'), weight, orig_rw),
        if(hit AND reweighs, weight, rw),
        if(hit AND reweighs, amount * weight / 100 * if(mode = 'U' AND new_portfolio LIKE 'B%', ccf / 100, 1), rwa),
        if(hit AND mode = 'D', true, deleted),
        if(hit, list_append(matches, name), matches)
    FROM (
        SELECT s.*, r.name, r.mode,
            CASE r.name
                WHEN '3.0001'
                    THEN s.entity = 'PARENT' AND source_app = 'OVERSEAS' AND portfolio IN ('DUMMY', 'VI') AND short_term
                WHEN '3' THEN s.entity = 'PARENT' AND source_app = 'OVERSEAS' AND orig_portfolio = 'DUMMY'
                WHEN '5' THEN s.entity = 'PARENT' AND source_app = 'CARD' AND portfolio = 'DUMMY'
                WHEN '6' THEN s.entity = 'PARENT' AND product = 'HOMEPLAN' AND portfolio = 'VIIIa' AND rw = 75
                WHEN '8' THEN s.entity = 'PARENT' AND portfolio = 'IV' AND short_term
                WHEN '8.1' THEN s.entity = 'FINANCE' AND portfolio = 'IV' AND short_term
                WHEN '20'
                    THEN s.entity = 'FINANCE' AND orig_portfolio = 'IX' AND orig_rw = 75 AND coalesce(orig_ltv, 0) <= 70
                ELSE r.entity = s.entity
                    AND report_month BETWEEN coalesce(effective_from, report_month) AND effective_to
                    AND (r.place <> 7 OR list_contains(matches, '8') AND orig_portfolio = 'IV')
                    AND (when_app IS NULL OR when_app = source_app)
                    AND (when_portfolio IS NULL OR when_portfolio = portfolio)
                    AND (when_currency IS NULL OR when_currency = currency)
                    AND (when_rw IS NULL OR when_rw = rw)
            END AS hit,
            CASE r.name
                WHEN '3' THEN 'VI' WHEN '5' THEN 'VIIIa' WHEN '6' THEN 'IX'
                ELSE coalesce(if(r.mode = 'U', set_portfolio, NULL), portfolio)
            END AS new_portfolio,
            r.name IN ('5', '6', '8', '8.1', '20') OR r.mode = 'U' AND set_rw IS NOT NULL AS reweighs,
            CASE r.name
                WHEN '5' THEN 75 WHEN '6' THEN 35 WHEN '20' THEN 35
                WHEN '8' THEN CASE WHEN rw = 50 THEN 20 WHEN rw = 100 THEN 50 ELSE rw END
                WHEN '8.1' THEN if(orig_rw = 100 AND collateral_id IS NULL, 50, 20)
                ELSE set_rw
            END AS weight
        FROM states s JOIN steps r ON r.step = s.step + 1
    )
)
SELECT * FROM states WHERE step = (SELECT count(*) FROM steps)

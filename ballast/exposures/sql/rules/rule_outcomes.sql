-- Each row after every update and delete rule, one rule per step.
WITH RECURSIVE sheet AS (
    SELECT *, row_number() OVER (ORDER BY line_no) AS step FROM ({{rules_in_force}}) WHERE mode IN ('U', 'D')
), states AS (
    SELECT 0::BIGINT AS step, row_id, entity, source_app, currency, amount, ccf, portfolio, rw, rwa,
        false AS deleted, NULL::VARCHAR AS rule_id
    FROM $rows
    UNION ALL
    SELECT step + 1, row_id, entity, source_app, currency, amount, ccf,
        if(updates, new_portfolio, portfolio),
        if(updates AND set_rw IS NOT NULL, set_rw, rw),
        if(updates AND set_rw IS NOT NULL, amount * set_rw / 100 * if(new_portfolio LIKE 'B%', ccf / 100, 1), rwa),
        if(hit AND NOT updates, true, deleted),
        if(hit, new_rule_id, rule_id)
    FROM (
        SELECT s.*, r.set_rw, r.rule_id AS new_rule_id, coalesce(r.set_portfolio, s.portfolio) AS new_portfolio,
            r.entity = s.entity
            AND if(r.when_app IS NULL, true, r.when_app = s.source_app)
            AND if(r.when_portfolio IS NULL, true, r.when_portfolio = s.portfolio)
            AND if(r.when_currency IS NULL, true, r.when_currency = s.currency)
            AND if(r.when_rw IS NULL, true, r.when_rw = s.rw) AS hit,
            hit AND r.mode = 'U' AS updates
        FROM states s JOIN sheet r ON r.step = s.step + 1
    )
)
SELECT * FROM states WHERE step = (SELECT count(*) FROM sheet)

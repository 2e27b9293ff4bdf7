SELECT 'RULE' AS source, line_no AS row_id, entity, 'MANUAL' AS source_app, set_portfolio AS portfolio, set_rw AS rw,
    amount, amount * set_rw / 100 AS rwa, false AS deleted, rule_id AS adjustment
FROM ({{rules_in_force}}) WHERE mode = 'I' AND amount IS NOT NULL

SELECT account_id, sum(position_amount) AS position_amount, sum(allocated_cmv) AS allocated_cmv,
    sum(residual_cmv) AS residual_cmv, sum(uncovered) AS uncovered,
    sum(list_sum([c.allocated_cmv, c.residual_cmv])) AS cmv
FROM collateral c GROUP BY account_id

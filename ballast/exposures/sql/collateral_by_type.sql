WITH floored AS (
    SELECT account_id,
        greatest(0, sum(allocated_cmv)) AS allocated_all,
        greatest(0, sum(residual_cmv)) AS residual_all,
        greatest(0, sum(allocated_cmv) FILTER (collateral_type = 'DEPOSIT')) AS allocated_deposit,
        greatest(0, sum(residual_cmv) FILTER (collateral_type = 'DEPOSIT')) AS residual_deposit,
        greatest(0, sum(allocated_cmv) FILTER (collateral_type = 'PLEDGE')) AS allocated_pledge,
        greatest(0, sum(residual_cmv) FILTER (collateral_type = 'PLEDGE')) AS residual_pledge,
        greatest(0, sum(allocated_cmv) FILTER (collateral_type IN ('PROPERTY', 'PREMISES'))) AS allocated_property,
        greatest(0, sum(residual_cmv) FILTER (collateral_type IN ('PROPERTY', 'PREMISES'))) AS residual_property,
        greatest(0, sum(allocated_cmv) FILTER (collateral_type = 'GOVT')) AS allocated_govt,
        greatest(0, sum(residual_cmv) FILTER (collateral_type = 'GOVT')) AS residual_govt,
        greatest(0, sum(allocated_cmv) FILTER (collateral_type = 'STANDBY')) AS allocated_standby,
        greatest(0, sum(residual_cmv) FILTER (collateral_type = 'STANDBY')) AS residual_standby
    FROM collateral GROUP BY account_id
)
SELECT account_id,
    allocated_all, residual_all, allocated_all + residual_all AS cmv_all,
    allocated_deposit, residual_deposit, allocated_deposit + residual_deposit AS cmv_deposit,
    allocated_pledge, residual_pledge, allocated_pledge + residual_pledge AS cmv_pledge,
    allocated_property, residual_property, allocated_property + residual_property AS cmv_property,
    allocated_govt, residual_govt, allocated_govt + residual_govt AS cmv_govt,
    allocated_standby, residual_standby, allocated_standby + residual_standby AS cmv_standby
FROM floored

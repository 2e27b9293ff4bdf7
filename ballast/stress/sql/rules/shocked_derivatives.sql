SELECT source, row_id, slot, scenario,
    CASE WHEN held THEN amount ELSE t * (1 - P['DERIV.NPL']) END AS crm,
    amount AS ead,
    CASE WHEN held THEN rwa ELSE crm * rw / 100 END AS stressed_rwa,
    CASE WHEN NOT held THEN t * P['DERIV.NPL'] END AS crm_npl,
    1.5 * crm_npl AS rwa_npl
FROM (
    SELECT *, amount IS DISTINCT FROM orig_amount AS differs,
        scenario = 'base' OR portfolio = 'B18' OR source = 'DERIVATIVE'
            OR collateral_id IS NOT NULL AND differs AS held,
        list_sum([current_exposure * P['DERIV.CURR_EXP_MULTIPLIER'], potential_exposure])
            - CASE WHEN differs THEN orig_amount - amount ELSE 0 END AS t
    FROM ({{with_scenarios($rows)}}) WHERE segment = 'DERIVATIVE'
)

-- $rows gives each exposure's figures and the bucket that sets its default rate.
WITH book AS (
    SELECT *, 'ST' AS programme FROM $rows
), severe AS (
    SELECT kind, value FROM ({{scenario_parameters}})
    WHERE programme = 'ST' AND segment = 'UNSECURED' AND scenario = 'severe'
), terms AS (
    SELECT s.* EXCLUDE (P, B), (scenario = 'base' OR portfolio = 'XI') IS TRUE AS held, 1 + P['ALL.LOAN_GROWTH'] AS G,
        CASE WHEN bucket IN ('M0', 'M1', 'M2', 'M3') THEN value ELSE 1 END AS rate
    FROM ({{with_scenarios(book)}}) s
    LEFT JOIN severe ON kind = CASE bucket
        WHEN 'M0' THEN 'NPL_00DPD' WHEN 'M1' THEN 'NPL_30DPD' WHEN 'M2' THEN 'NPL_60DPD' WHEN 'M3' THEN 'NPL_90DPD'
    END
)
SELECT row_id, scenario,
    CASE WHEN held THEN amount ELSE amount * G * (1 - rate) END AS crm,
    CASE WHEN NOT held THEN amount * G * rate END AS crm_npl,
    crm_npl * k AS ca,
    CASE WHEN held THEN amount * k ELSE (crm + crm_npl - ca) * k END AS ead,
    CASE WHEN held THEN rwa ELSE crm * k * rw / 100 END AS stressed_rwa,
    (crm_npl - ca) * 1.5 * k AS rwa_npl
FROM terms

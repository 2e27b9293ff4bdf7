WITH terms AS (
    SELECT * EXCLUDE (P, B), NULL::DOUBLE AS ltv,
        scenario <> 'base' AND unit NOT IN ('CONSOL', 'HEADOFFICE', 'WORKOUT') AS splits,
        CASE WHEN unit IN ('MAINLAND', 'REALEST') THEN 'MAINLAND' ELSE 'HOME' END AS R,
        1 + P[segment || '.LOAN_GROWTH'] AS G,
        P[segment || '.NPL'] AS rate,
        P[segment || '.NPLCOV'] * (1 + P[R || '.PROPERTY_PRICE_YOY']) * (1 - P[R || '.PROPERTY_COLL_HAIRCUT']) AS cover,
        P[segment || '.LGD'] AS lgd,
        CASE scenario WHEN 'base' THEN amount * G END AS plain_crm,
        amount * G * k AS plain_ead,
        rwa * G AS plain_rwa
    FROM ({{with_scenarios($rows)}}) WHERE segment IN ('PROPERTY', 'MAINLAND', 'OTHER')
)
{{npl_split(terms)}}

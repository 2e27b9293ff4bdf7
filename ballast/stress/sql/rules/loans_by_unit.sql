WITH terms AS (
    SELECT * EXCLUDE (P, B), NULL::DOUBLE AS ltv,
        unit NOT IN ('CORP', 'REALEST', 'MAINLAND', 'INTL', 'BRANCH', 'RETAIL', 'SMALLBIZ', 'TREASURY') AS flat,
        NOT flat AND scenario <> 'base' AS splits,
        CASE unit WHEN 'BRANCH' THEN branch_rates ELSE unit END AS U,
        CASE WHEN unit IN ('MAINLAND', 'REALEST') THEN 'MAINLAND' ELSE 'HOME' END AS R,
        1 + P['ALL.LOAN_GROWTH'] AS G,
        P[U || '.NPL'] + B[U || '.NPLBASE'] AS rate,
        P[U || '.NPLCOV'] * (1 + P[R || '.PROPERTY_PRICE_YOY']) * (1 - P[R || '.PROPERTY_COLL_HAIRCUT']) AS cover,
        P[U || '.LGD'] AS lgd,
        CASE WHEN flat THEN amount ELSE amount * G END AS plain_crm,
        CASE WHEN flat THEN rwa * 100 / nullif(rw, 0) ELSE amount * G * k END AS plain_ead,
        CASE WHEN flat THEN rwa ELSE rwa * G END AS plain_rwa
    FROM ({{with_scenarios($rows)}}) WHERE segment = 'LOANS'
)
{{npl_split(terms)}}

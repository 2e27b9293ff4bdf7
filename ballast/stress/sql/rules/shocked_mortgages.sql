WITH rates AS (
    SELECT * EXCLUDE (P, B), programme IN ('RST', 'RP') AS reverse,
        CASE WHEN unit IN ('MAINLAND', 'REALEST') AND NOT reverse THEN 'MAINLAND' ELSE 'HOME' END AS R,
        1 + P[if(reverse, 'MORTGAGE', 'ALL') || '.LOAN_GROWTH'] AS G,
        1 + B[if(reverse, 'MORTGAGE', 'ALL') || '.LOAN_GROWTH'] AS base_G,
        P['MORTGAGE.NPL'] + if(reverse, 0, B['MORTGAGE.NPLBASE']) AS rate,
        (1 + P[R || '.PROPERTY_PRICE_YOY']) * (1 - P[R || '.PROPERTY_COLL_HAIRCUT']) AS d,
        P['MORTGAGE.LGD'] AS lgd
    FROM ({{with_scenarios($rows)}}) WHERE segment = 'MORTGAGE'
), valued AS (
    SELECT rates.*, scenario <> 'base' AND unit <> 'CONSOL' AS splits,
        CASE WHEN (cmv IS NULL OR cmv = 0) AND orig_ltv > 0 THEN amount * 100 / orig_ltv ELSE cmv END AS V,
        CASE WHEN V > 0 THEN amount * 100 / V ELSE current_ltv END AS L,
        L / nullif(d, 0) AS scaled, V * d * base_G AS W
    FROM rates LEFT JOIN ({{account_coverage}}) USING (account_id)
), terms AS (
    SELECT *,
        CASE
            WHEN scenario = 'base' THEN L
            WHEN NOT splits THEN NULL
            WHEN (scaled IS NULL OR scaled = 0) AND W > 0 THEN amount * G * 100 / W
            ELSE scaled
        END AS ltv,
        CASE WHEN ltv > 0 THEN least(1, 100 / ltv) ELSE 0 END AS cover,
        amount * G AS plain_crm,
        amount * k * if(scenario = 'base' OR reverse, G, 1) AS plain_ead,
        rwa * if(scenario = 'base' OR reverse, G, 1) AS plain_rwa
    FROM valued
)
{{npl_split(terms)}}

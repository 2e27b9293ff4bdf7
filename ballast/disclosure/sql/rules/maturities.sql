WITH account_dates AS (
    FROM exposure_details QUALIFY detail_id = min(detail_id) OVER (PARTITION BY account_id, orig_portfolio)
), facility_dates AS (
    FROM exposure_details
    WHERE facility_id <> '##########' AND year(facility_maturity) > 1960 AND year(facility_maturity) <> 9999
    QUALIFY detail_id = min(detail_id) OVER (PARTITION BY facility_id)
), card_dates AS (
    FROM loans WHERE book = 'RETAIL' AND maturity IS NOT NULL
    QUALIFY loan_id = min(loan_id) OVER (PARTITION BY account_no)
), resolved AS (
    SELECT * EXCLUDE (candidates), list_max(candidates) AS maturity,
        CASE WHEN maturity IS NOT NULL
            THEN ['ACCOUNT', 'FACILITY', 'BRANCH', 'CARD'][list_position(candidates, maturity)]
        END AS maturity_source
    FROM (
        SELECT r.* EXCLUDE (maturity), [a.maturity, f.facility_maturity, r.maturity, c.maturity] AS candidates
        FROM $rows r
        LEFT JOIN account_dates a ON a.account_id = r.account_id AND a.orig_portfolio = r.orig_portfolio
        LEFT JOIN facility_dates f ON f.facility_id = r.facility_id
        LEFT JOIN card_dates c ON c.account_no = r.deal_ref
    )
)
SELECT *,
    CASE
        WHEN source_app LIKE 'NOSTRO%' OR facility_type = 'NOSTRO' THEN 'NOSTRO'
        WHEN maturity >= DATE '2014-06-30' THEN 'UNEXPIRED'
        WHEN year(maturity) <> 1900 AND exposure > 0 AND exposure <= 50 THEN 'REMNANT'
        WHEN maturity IS NULL AND exposure > 0 AND exposure <= 500 THEN 'OVERDRAFT'
        WHEN maturity IS NULL AND orig_portfolio = 'X19d' THEN 'FIXED_ASSET'
        ELSE 'ON_DEMAND'
    END AS rule,
    CASE rule
        WHEN 'UNEXPIRED' THEN (maturity - DATE '2014-06-30') / 365
        WHEN 'REMNANT' THEN 20 WHEN 'FIXED_ASSET' THEN 20 ELSE 0
    END AS years
FROM resolved

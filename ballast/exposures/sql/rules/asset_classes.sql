SELECT * EXCLUDE (listed), listed IS NOT NULL AS known,
    CASE
        WHEN listed IS NOT NULL THEN listed
        WHEN collateral_type = 'STANDBY' THEN 'BANK'
        WHEN collateral_type = 'DEPOSIT' THEN 'CASH'
        WHEN collateral_type = 'GOVT' THEN 'SOVEREIGN'
        WHEN counterparty_type IN ('BANK', 'PUBLIC', 'CORPORATE') THEN counterparty_type
        WHEN counterparty_type IN ('SMALLBIZ', 'INDIVIDUAL') THEN 'RETAIL'
        WHEN counterparty_type = 'DUMMY' THEN CASE
            WHEN product = 'GLOBAL_LINE' THEN 'SUNDRY'
            WHEN product = 'CARD_UNDRAWN' OR source_app = 'UPLOAD' AND coalesce(rw, 0) < 100 THEN 'RETAIL'
            ELSE 'CORPORATE'
        END
        WHEN entity IN ('MAINLAND', 'BRANCH')
            THEN CASE WHEN coalesce(rw, 0) < 100 THEN 'RETAIL' WHEN rw = 100 THEN 'CORPORATE' END
        WHEN counterparty_type = 'BROKER' THEN 'SECURITIES'
        WHEN source_app = 'CARD' THEN 'RETAIL'
        ELSE 'SUNDRY'
    END AS asset_class
FROM (
    SELECT *, CASE
        WHEN portfolio IN ('Ia', 'Ib', 'Ic') THEN 'SOVEREIGN'
        WHEN portfolio IN ('II4', 'II5') THEN 'PUBLIC'
        WHEN portfolio = 'III' THEN 'DEVBANK'
        WHEN portfolio = 'IV' THEN 'BANK'
        WHEN portfolio = 'V' THEN 'SECURITIES'
        WHEN portfolio = 'VI' THEN 'CORPORATE'
        WHEN portfolio IN ('VII', 'X19c') THEN 'FUNDS'
        WHEN portfolio IN ('VIII', 'VII15a', 'VII16') THEN 'CASH'
        WHEN portfolio IN ('VIIIa', 'VIIIb') THEN 'RETAIL'
        WHEN portfolio = 'IX' THEN 'MORTGAGE'
        WHEN portfolio IN ('X19a', 'X19b', 'X19d', 'X19e', '20e') THEN 'SUNDRY'
        WHEN portfolio = 'XI' THEN 'PASTDUE'
        WHEN portfolio IN ('XIII_22a', 'VII15b') THEN 'OTHER'
        WHEN portfolio IN ('B10', 'B11', 'B12', 'B14', 'B15', 'B18') THEN 'DERIVATIVE'
    END AS listed
    FROM $rows
)

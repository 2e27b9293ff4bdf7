SELECT *,
    CASE
        WHEN customer_subtype IN ('31', '32', '33') OR orig_portfolio IN ('IV', 'V') THEN 'FINANCIAL'
        WHEN orig_portfolio IN ('Ia', 'Ib', 'Ic') THEN 'SOVEREIGN'
        WHEN usage_code IN ('1010', '1020', '1040', '1050', '1060', '1070', '1100', '1110', '5000', '5100')
            THEN 'INDUSTRIAL'
        WHEN usage_code IN ('1030', '1080', '1090', '4030') THEN 'CONSUMER'
        WHEN usage_code IN ('4010', '4011', '4012') THEN 'TECHNOLOGY'
        WHEN usage_code IN ('3000', '3010', '3011', '3012', '3020', '3030', '4000', '4020', '5500', '8552')
            THEN 'UTILITIES'
        ELSE 'OTHER'
    END AS sector,
    CASE WHEN regexp_full_match(symbol, 'AAA|(AA|A|BBB)[+-]?') THEN 'IG' ELSE 'HY_NR' END AS quality
FROM $rows

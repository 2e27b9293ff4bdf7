WITH entries AS ({{concentration_entries}})
SELECT r.*, m.code AS mainland_code, regexp_full_match(i.code, 'B[12][a-d]') IS TRUE AS property,
    (CASE entity WHEN 'MAINLAND' THEN facility_type = 'BOND' ELSE product LIKE 'AFS%' END) IS TRUE AS debt_security,
    CASE
        WHEN orig_portfolio = 'IX' AND coalesce(entity, '') <> 'MAINLAND' THEN 'MORTGAGE'
        WHEN property THEN 'PROPERTY'
        WHEN asset_class IN ('BANK', 'SECURITIES') THEN 'BANK'
        WHEN asset_class = 'DERIVATIVE' THEN 'DERIVATIVE'
        WHEN mainland_code IS NOT NULL AND NOT debt_security THEN 'MAINLAND'
        WHEN asset_class IN ('PASTDUE', 'OTHER') THEN 'PASTDUE'
        ELSE 'OTHER'
    END AS segment
FROM $rows r
LEFT JOIN (FROM entries WHERE list_name = 'MAINLAND') m ON m.account_id = r.account_id
LEFT JOIN (FROM entries WHERE list_name = 'INDUSTRY') i ON i.account_id = r.account_id

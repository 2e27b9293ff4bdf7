SELECT loan_id,
    CASE source_app
        WHEN 'CARD' THEN '4400' || account_no
        WHEN 'LEASE' THEN '07' || account_no
        WHEN 'TRADE' THEN customer_id || account_no
        ELSE account_no
    END AS account_id,
    CASE
        WHEN product IN ('MARGIN', 'BANK_BILL') THEN '1.3'
        WHEN NOT coalesce(on_balance, false) THEN '1.2'
        WHEN coalesce(principal, 0) <= 0 THEN '1.1'
        WHEN product_type LIKE 'COLLECTION%' THEN '1'
    END AS deleted,
    CASE
        WHEN unit IN ('SME', 'EQUIPMENT') THEN 'SMALLBIZ'
        WHEN product IN ('MORTGAGE', 'MORTGAGE_SHOP') THEN 'MORTGAGE'
        WHEN product = 'TAXI' THEN 'TAXI'
        WHEN product IN ('CARD', 'CREDIT_LINE') THEN 'CARD'
        ELSE 'OTHER'
    END AS unit_group,
    (
        on_balance AND unit IN ('CONSUMER', 'WEALTH')
        AND (product LIKE 'PERSONAL%' OR product IN ('CREDIT_LINE', 'OVERDRAFT', 'REBOOKED'))
    ) IS TRUE AS unsecured,
    CASE
        WHEN NOT unsecured THEN NULL
        WHEN account_no LIKE '99999%' THEN 'STAFF'
        WHEN facility_id LIKE '#####%' THEN 'TEMPORARY'
        WHEN customer_type = 'C' THEN 'COMPANY'
    END AS exclusion
FROM loans WHERE book = 'RETAIL'

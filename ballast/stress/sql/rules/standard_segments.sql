SELECT *, CASE
    WHEN asset_class IN ('SOVEREIGN', 'PUBLIC', 'DEVBANK') THEN 'SOVEREIGN'
    WHEN asset_class IN ('PASTDUE', 'OTHER') THEN 'PASTDUE'
    WHEN asset_class IN ('BANK', 'SECURITIES') THEN 'BANK'
    WHEN asset_class IN ('CORPORATE', 'FUNDS', 'RETAIL', 'SUNDRY') THEN 'LOANS'
    ELSE coalesce(asset_class, 'EXCEPTION')
END AS segment
FROM $rows

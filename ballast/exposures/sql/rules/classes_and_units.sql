SELECT *, CASE
    WHEN facility_id IN (SELECT facility_id FROM side_lists WHERE list_name = 'REALEST') THEN 'REALEST'
    WHEN portfolio IN ('B10', 'B11', 'B12', 'B14', 'B15', 'B18') THEN 'TREASURY'
    WHEN entity = 'FINANCE' THEN 'RETAIL'
    WHEN source_unit IS NOT NULL THEN CASE
        WHEN source_unit = 'WORKOUT' AND counterparty_type = 'CORPORATE' THEN 'CORP'
        WHEN counterparty_type = 'SMALLBIZ' AND (source_unit = 'WORKOUT' OR NOT known) THEN 'SMALLBIZ'
        WHEN team = 'BUSINESS_BANKING' THEN 'SMALLBIZ'
        WHEN source_app = 'OVERSEAS' THEN 'INTL'
        ELSE source_unit
    END
    WHEN entity IN ('MAINLAND', 'BRANCH') THEN entity
    WHEN source_app = 'OVERSEAS' THEN 'INTL'
    WHEN source_app = 'CARD' THEN 'RETAIL'
    WHEN source_app IS NULL AND account_id IS NULL THEN 'CONSOL'
    WHEN counterparty_type = 'INDIVIDUAL' THEN 'RETAIL'
    ELSE 'CORP'
END AS unit
FROM ({{asset_classes($rows)}})

SELECT * FROM side_lists WHERE list_name IN ('MAINLAND', 'INDUSTRY') AND account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_name, account_id ORDER BY source NULLS LAST, entry_id) = 1

SELECT source, row_id, slot, account_id, portfolio, amount, rw, rwa, adjustment, consolidated, solo,
    notch, asset_class, unit, allocated
FROM ({{fact_rows}})

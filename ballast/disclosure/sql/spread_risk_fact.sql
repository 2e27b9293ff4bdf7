SELECT source, row_id, slot, side, origin, exposure, maturity, maturity_source, sector, quality, years, rule
FROM ({{spread_risk_rows}})

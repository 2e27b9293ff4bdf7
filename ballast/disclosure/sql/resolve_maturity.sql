WITH kept AS ({{unsliced_june}})
SELECT row_id, maturity, maturity_source FROM ({{maturities(kept)}})

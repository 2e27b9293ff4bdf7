WITH kept AS ({{unsliced_june}})
SELECT row_id, rule, years FROM ({{maturities(kept)}})

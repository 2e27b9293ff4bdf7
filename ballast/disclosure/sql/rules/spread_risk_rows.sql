WITH fact AS MATERIALIZED ({{fact_rows}}), kept AS ({{unsliced(fact)}}), dated AS ({{maturities(kept)}})
FROM ({{sectors(dated)}})

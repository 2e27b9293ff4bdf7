-- The one row of $rows gives the programme.
WITH fact AS (SELECT *, NULL::VARCHAR AS branch_rates FROM ({{fact_rows}}), $rows),
segmented AS MATERIALIZED ({{reverse_segments(fact)}})
FROM ({{stressed_fact(segmented)}})

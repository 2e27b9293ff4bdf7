-- The one row of $rows gives the programme, and the unit whose rates the branch uses.
WITH fact AS (FROM ({{fact_rows}}), $rows), segmented AS MATERIALIZED ({{standard_segments(fact)}})
FROM ({{stressed_fact(segmented)}})

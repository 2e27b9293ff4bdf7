SELECT count(*) AS forms, count(*) FILTER (bad) AS bads, bads / nullif(forms, 0) AS bad_rate
FROM ({{scorecard_sample}})

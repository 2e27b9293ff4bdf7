WITH fact AS MATERIALIZED ({{fact_rows}})
SELECT selection, count(*) AS row_count, sum(orig_amount) AS orig_amount
FROM ({{debt_securities_extract}}) JOIN fact USING (source, row_id, slot)
GROUP BY selection

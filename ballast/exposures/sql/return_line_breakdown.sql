SELECT CASE portfolio WHEN 'Ia' THEN 1 ELSE 49 END AS line,
    source, adjustment, deleted, elim_combined, elim_consolidated,
    sum(orig_amount) / 1000 AS orig_amount, sum(amount) / 1000 AS amount, sum(rwa) / 1000 AS rwa
FROM ({{fact_rows}})
WHERE portfolio = 'Ia' AND rw = 0 OR portfolio = 'VII16' AND rw = 20
GROUP BY ALL

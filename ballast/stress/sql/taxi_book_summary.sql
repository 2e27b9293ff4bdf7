WITH classed AS ({{standard_slices}}), flagged AS ({{scoped(classed)}})
SELECT asset_class, unit, scenario, count(*) AS row_count, sum(t.amount) AS amount, sum(rwa) AS rwa,
    sum(ia) AS ia, sum(crm) AS crm, sum(stressed_rwa) AS stressed_rwa
FROM ({{taxi_book_mart}}) t JOIN flagged USING (row_id)
WHERE consolidated
GROUP BY 1, 2, 3

SELECT last_day(as_of) AS report_month, entity, portfolio, count(*) AS row_count,
    count(*) FILTER (loaded_at::DATE > last_day(as_of) + 2) AS late_rows, sum(amount) AS amount, sum(rwa) AS rwa
FROM exposures GROUP BY 1, 2, 3

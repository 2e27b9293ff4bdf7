WITH booked AS MATERIALIZED (
    SELECT date_trunc('quarter', min(report_month))::DATE AS vintage, max(month_on_book) AS last_month,
        min(month_on_book) FILTER (bad) AS first_bad
    FROM ({{performance_panel}}) GROUP BY application_id
), months AS (
    SELECT vintage, unnest(generate_series(1, longest))::INT AS month_on_book
    FROM (SELECT vintage, max(last_month) AS longest FROM booked GROUP BY 1)
)
SELECT vintage, month_on_book, count(*) AS applications, count(*) FILTER (last_month >= month_on_book) AS observed,
    count(*) FILTER (first_bad <= month_on_book) AS bads, bads / applications AS bad_rate
FROM months JOIN booked USING (vintage) GROUP BY 1, 2

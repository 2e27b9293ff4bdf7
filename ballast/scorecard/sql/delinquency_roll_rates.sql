WITH states AS MATERIALIZED (
    SELECT application_id, report_month,
        CASE WHEN cycles_due < 0 THEN 0 WHEN cycles_due > 5 THEN 5 ELSE cycles_due END AS state
    FROM ({{performance_panel}}) WHERE cycles_due IS NOT NULL
)
SELECT a.state AS from_state, b.state AS to_state, count(*) AS moves,
    moves / sum(moves) OVER (PARTITION BY a.state) AS rate
FROM states a JOIN states b ON b.application_id = a.application_id AND b.report_month = last_day(a.report_month + 1)
GROUP BY 1, 2

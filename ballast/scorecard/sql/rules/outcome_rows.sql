WITH histories AS (
    SELECT application_id,
        min(month_on_book) FILTER (bad) AS first_bad,
        min(month_on_book) FILTER (indeterminate) AS first_indeterminate,
        (list(month_on_book ORDER BY month_on_book) FILTER (days_delinquent >= 60 OR cycles_due >= 4))[2]
            AS second_late,
        max(month_on_book) AS last_month, max(exclusion) AS exclusion, max(opened) AS opened, max(closed) AS closed
    FROM ({{panel_rows($rows)}}) GROUP BY 1
)
SELECT form_id, application_id,
    CASE WHEN form_id IS NULL THEN 'HISTORY_ONLY' WHEN last_month IS NULL THEN 'FORM_ONLY' ELSE 'BOTH' END AS presence,
    first_bad, first_indeterminate, second_late, last_month, exclusion, opened, closed
FROM applications FULL JOIN histories USING (application_id)

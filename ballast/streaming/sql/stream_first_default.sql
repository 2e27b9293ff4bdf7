WITH months AS (
    SELECT application_id, last_day(month_end) AS month,
        bool_or(days_delinquent >= 60 OR cycles_due >= 4) AS late,
        bool_or(
            days_delinquent >= 90 OR cycles_due >= 5 OR regexp_matches(block_code, '[OYGB]')
            OR block_code LIKE '%U%' AND balance > 0
        ) AS bad
    FROM performance WHERE application_id IS NOT NULL GROUP BY 1, 2
)
SELECT application_id, min(month) AS first_month, min(month) FILTER (bad) AS first_bad,
    (list(month ORDER BY month) FILTER (late))[2] AS second_late
FROM months GROUP BY 1 HAVING bool_or(late OR bad)

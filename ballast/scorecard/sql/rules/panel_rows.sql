WITH marked AS (
    SELECT *, last_day(month_end) AS report_month,
        (
            days_delinquent >= 90 OR cycles_due >= 5 OR regexp_matches(block_code, '[OYGB]')
            OR block_code LIKE '%U%' AND balance > 0
        ) IS TRUE AS bad,
        NOT bad AND (
            days_delinquent >= 60 OR cycles_due >= 4 OR block_code LIKE '%X%'
            OR kind = 'CARD' AND regexp_matches(block_code, '[AJQ]')
        ) IS TRUE AS indeterminate,
        CASE
            WHEN status LIKE '%4%' THEN 1
            WHEN supplementary THEN 2
            WHEN block_code LIKE '%Z%' THEN 100
            WHEN block_code LIKE '%F%' THEN 101
            WHEN block_code LIKE '%L%' AND kind = 'CARD' THEN 103
        END AS exclusion
    FROM $rows WHERE application_id IS NOT NULL
)
SELECT *,
    (1 + date_diff('month', min(report_month) OVER (PARTITION BY application_id), report_month))::INT AS month_on_book
FROM marked
QUALIFY row_number() OVER (
    PARTITION BY application_id, report_month ORDER BY exclusion NULLS FIRST, status NULLS FIRST, record_id
) = 1

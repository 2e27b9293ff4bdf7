SELECT application_id, last_day(month_end) AS report_month, record_id, account_no, store,
    count(*) OVER (PARTITION BY application_id, last_day(month_end)) AS copies
FROM performance WHERE application_id IS NOT NULL
QUALIFY copies > 1

SELECT kind, last_day(month_end) AS report_month, store, count(*) AS row_count,
    count(DISTINCT account_no) AS accounts, sum(balance) AS balance
FROM ({{kept_history}}) GROUP BY ALL

SELECT application_id, report_month, record_id, month_on_book, bad, indeterminate, exclusion,
    cycles_due, days_delinquent, balance
FROM ({{panel_rows(performance)}})

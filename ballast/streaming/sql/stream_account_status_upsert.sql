SELECT account_no, record_id, application_id, month_end, block_code, cycles_due, days_delinquent, balance
FROM performance
QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY month_end DESC, loaded_at DESC, record_id DESC) = 1

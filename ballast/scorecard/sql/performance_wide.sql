WITH panel AS MATERIALIZED (
    {{performance_panel}}
), days AS (
    PIVOT (SELECT application_id, 'days_' || month_on_book AS heading, days_delinquent FROM panel)
    ON heading IN (
        'days_1', 'days_2', 'days_3', 'days_4', 'days_5', 'days_6',
        'days_7', 'days_8', 'days_9', 'days_10', 'days_11', 'days_12'
    ) USING max(days_delinquent)
), balances AS (
    PIVOT (SELECT application_id, 'balance_' || month_on_book AS heading, balance FROM panel)
    ON heading IN (
        'balance_1', 'balance_2', 'balance_3', 'balance_4', 'balance_5', 'balance_6',
        'balance_7', 'balance_8', 'balance_9', 'balance_10', 'balance_11', 'balance_12'
    ) USING max(balance)
)
FROM (SELECT application_id, max(month_on_book) AS last_month FROM panel GROUP BY 1)
LEFT JOIN days USING (application_id)
LEFT JOIN balances USING (application_id)

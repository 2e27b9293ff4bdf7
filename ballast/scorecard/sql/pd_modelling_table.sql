WITH panel AS MATERIALIZED (
    {{performance_panel}}
), pairs AS (
    SELECT own.application_id, own.report_month, own.month_on_book, own.cycles_due, own.balance,
        datediff('month', own.report_month, other.report_month) AS ahead,
        ahead BETWEEN -11 AND 0 AS is_past, ahead BETWEEN 1 AND 12 AND other.bad AS is_default,
        other.cycles_due AS other_cycles, other.balance AS other_balance
    FROM panel own JOIN panel other USING (application_id)
    WHERE NOT own.bad AND own.exclusion IS NULL
)
SELECT application_id, report_month, month_on_book, cycles_due, balance,
    count(*) FILTER (is_past)::INT AS months_seen,
    count(*) FILTER (is_past AND other_cycles > 0)::INT AS late_months,
    max(other_cycles) FILTER (is_past) AS worst_cycles,
    avg(other_balance) FILTER (is_past) AS mean_balance,
    min(ahead) FILTER (is_default)::INT AS months_to_default,
    first(other_balance ORDER BY ahead) FILTER (is_default) AS default_balance,
    CASE WHEN bool_or(is_default) THEN 'BAD' WHEN max(ahead) >= 12 THEN 'GOOD' ELSE 'CENSORED' END AS outcome
FROM pairs GROUP BY application_id, report_month, month_on_book, cycles_due, balance

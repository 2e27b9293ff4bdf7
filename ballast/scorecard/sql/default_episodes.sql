WITH months AS MATERIALIZED ({{panel_rows(performance)}}),
third_good AS (
    SELECT m.application_id, m.month_on_book FROM months m
    JOIN months g ON g.application_id = m.application_id AND m.month_on_book - g.month_on_book IN (0, 1, 2)
    WHERE NOT g.bad GROUP BY 1, 2 HAVING count(*) = 3
),
bad_rows AS (
    SELECT b.application_id, b.month_on_book, min(c.month_on_book) AS cure FROM months b
    LEFT JOIN third_good c ON c.application_id = b.application_id AND c.month_on_book > b.month_on_book
    WHERE b.bad GROUP BY 1, 2
),
spells AS (
    SELECT application_id, cure, min(month_on_book) AS start, count(*) AS bad_months,
        coalesce(cure, any_value(last_month)) AS finish, row_number() OVER in_turn AS episode,
        lag(cure, 1, 0) OVER in_turn AS last_cure
    FROM bad_rows
    JOIN (SELECT application_id, max(month_on_book) AS last_month FROM months GROUP BY 1) USING (application_id)
    GROUP BY 1, 2 WINDOW in_turn AS (PARTITION BY application_id ORDER BY cure NULLS LAST)
)
SELECT s.application_id, episode::INT AS episode, d.report_month AS default_month, e.report_month AS end_month,
    cure IS NOT NULL AS cured, bad_months::INT AS bad_months, d.balance AS ead, e.balance AS end_balance,
    p.report_month AS prior_month, p.balance AS prior_balance, p.credit_limit AS prior_limit,
    CASE WHEN p.kind = 'CARD' AND p.credit_limit > p.balance
        THEN 100 * (d.balance - p.balance) / (p.credit_limit - p.balance)
    END AS ccf
FROM spells s
JOIN months d ON d.application_id = s.application_id AND d.month_on_book = start
JOIN months e ON e.application_id = s.application_id AND e.month_on_book = finish
LEFT JOIN months p ON p.application_id = s.application_id
    AND p.month_on_book BETWEEN greatest(start - 12, last_cure + 1) AND start - 1
QUALIFY row_number() OVER (PARTITION BY s.application_id, s.episode ORDER BY p.month_on_book) = 1

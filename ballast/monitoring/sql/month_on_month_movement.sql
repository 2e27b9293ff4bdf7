SELECT account_id,
    CASE WHEN min(month(as_of)) = 6 THEN 'NEW' WHEN max(month(as_of)) = 5 THEN 'CLOSED' ELSE 'KEPT' END AS status,
    sum(amount) FILTER (month(as_of) = 5) AS amount_may, sum(amount) FILTER (month(as_of) = 6) AS amount_june,
    sum(rwa) FILTER (month(as_of) = 5) AS rwa_may, sum(rwa) FILTER (month(as_of) = 6) AS rwa_june,
    round(coalesce(rwa_june, 0) - coalesce(rwa_may, 0), 2) AS rwa_change
FROM exposures WHERE account_id IS NOT NULL AND year(as_of) = 2014 AND month(as_of) IN (5, 6)
GROUP BY account_id

SELECT list_name, count(*) - count(x.account_id) AS matched_accounts, count(x.account_id) AS missing_accounts,
    sum(x.on_balance) AS missing_on_balance, sum(x.off_balance) AS missing_off_balance, sum(total) AS missing_total
FROM ({{concentration_entries}}) LEFT JOIN ({{concentration_exceptions}}) x USING (list_name, account_id)
GROUP BY list_name

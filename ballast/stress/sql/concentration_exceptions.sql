SELECT list_name, account_id, source, code, on_balance, off_balance, list_sum([on_balance, off_balance]) AS total
FROM ({{concentration_entries}}) ANTI JOIN ({{june_slices}}) USING (account_id)

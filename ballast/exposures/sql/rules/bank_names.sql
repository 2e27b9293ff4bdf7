SELECT trim(customer_name, ' ') AS bank_name, customer_id AS bank_id
FROM side_lists WHERE list_name = 'BANKNAME'
QUALIFY row_number() OVER (PARTITION BY bank_name ORDER BY entry_id) = 1

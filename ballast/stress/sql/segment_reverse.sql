SELECT row_id, mainland_code, property, debt_security, segment FROM ({{reverse_slices}})

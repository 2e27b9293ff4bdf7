WITH june AS ({{june_system_rows}})
SELECT row_id, notch, basis, proxy, symbol FROM ({{rated(june)}})

WITH june AS ({{june_system_rows}}), classed AS ({{classes_and_units(june)}})
SELECT *, 'ST' AS programme, 'INTL' AS branch_rates FROM ({{standard_segments(classed)}})

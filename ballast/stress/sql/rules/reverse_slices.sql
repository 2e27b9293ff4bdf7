WITH june AS ({{june_system_rows}}), classed AS ({{classes_and_units(june)}})
SELECT *, 'RST' AS programme FROM ({{reverse_segments(classed)}})

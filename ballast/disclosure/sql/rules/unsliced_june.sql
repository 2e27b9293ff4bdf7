WITH june AS ({{june_system_rows}}), flagged AS ({{scoped(june)}})
FROM ({{unsliced(flagged)}})

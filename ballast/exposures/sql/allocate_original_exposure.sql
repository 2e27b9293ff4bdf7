WITH june AS ({{june_slices}}), flagged AS ({{scoped(june)}})
SELECT row_id, slices, allocated FROM ({{allocated(flagged)}})

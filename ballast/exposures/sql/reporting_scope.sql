SELECT row_id, deleted, elim_combined, elim_consolidated, consolidated, solo FROM ({{scoped(exposures)}})

SELECT row_id, unit FROM ({{classes_and_units(exposures)}})

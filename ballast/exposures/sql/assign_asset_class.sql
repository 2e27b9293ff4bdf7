SELECT row_id, known, asset_class FROM ({{asset_classes(exposures)}})

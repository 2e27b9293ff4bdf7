WITH segmented AS ({{standard_slices}})
SELECT * EXCLUDE (source, slot) FROM ({{shocked_derivatives(segmented)}})

WITH segmented AS ({{standard_slices}}), with_ratings AS ({{rated(segmented)}})
SELECT * EXCLUDE (source, slot) FROM ({{downgraded_banks(with_ratings)}})

WITH with_ratings AS (FROM exposures JOIN ({{assign_ratings}}) USING (row_id))
SELECT row_id, sector, quality FROM ({{sectors(with_ratings)}})

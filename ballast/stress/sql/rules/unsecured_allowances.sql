-- $rows gives each slice's row_id and the bucket that sets its default rate.
WITH bucketed AS (SELECT e.*, bucket FROM $rows JOIN exposures e USING (row_id))
FROM ({{unsecured_measures(bucketed)}})

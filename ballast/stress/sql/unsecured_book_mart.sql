WITH migrated AS MATERIALIZED ({{migrated_slices}}), moved AS (SELECT row_id, new_bucket AS bucket FROM migrated)
SELECT row_id, scenario, band, bucket, new_bucket, crm, crm_npl, ca, ead, stressed_rwa, rwa_npl
FROM migrated JOIN ({{unsecured_allowances(moved)}}) USING (row_id)

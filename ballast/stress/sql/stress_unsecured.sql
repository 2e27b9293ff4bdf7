WITH actual AS (SELECT row_id, bucket FROM ({{segment_standard}}) WHERE unsecured)
FROM ({{unsecured_allowances(actual)}})

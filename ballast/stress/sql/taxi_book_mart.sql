WITH taxis AS (
    SELECT row_id, amount, rw, rwa, licence
    FROM ({{segment_standard}}) JOIN exposures USING (row_id) JOIN loans USING (loan_id)
    WHERE taxi
)
FROM ({{taxi_defaults(taxis)}})

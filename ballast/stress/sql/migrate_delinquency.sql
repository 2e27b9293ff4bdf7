SELECT band, bucket, new_bucket, count(*) AS row_count FROM ({{migrated_slices}}) GROUP BY ALL

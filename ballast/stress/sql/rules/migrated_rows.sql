-- $rows has a row_id, band, bucket and eligible.
WITH shuffled AS (
    SELECT *, count(*) OVER stratum AS n,
        row_number() OVER (stratum ORDER BY md5('12353546|' || row_id)[:8], row_id) AS r
    FROM $rows WINDOW stratum AS (PARTITION BY eligible, band, bucket)
), quotas(band, bucket, target, per_mille) AS (
    VALUES
        (1, 'M0', 'M0', 971), (1, 'M0', 'M1', 996), (1, 'M0', 'M3', 998), (1, 'M0', 'M4', 1000),
        (1, 'M1', 'M1', 909), (1, 'M1', 'M2', 1000),
        (2, 'M0', 'M0', 956), (2, 'M0', 'M1', 993), (2, 'M0', 'M2', 995), (2, 'M0', 'M3', 999), (2, 'M0', 'M5', 1000),
        (2, 'M1', 'M1', 968), (2, 'M1', 'M2', 1000),
        (2, 'M2', 'M2', 800), (2, 'M2', 'M3', 1000),
        (3, 'M0', 'M0', 980), (3, 'M0', 'M1', 995), (3, 'M0', 'M2', 998), (3, 'M0', 'M3', 999), (3, 'M0', 'M4', 1000),
        (3, 'M1', 'M1', 927), (3, 'M1', 'M2', 976), (3, 'M1', 'M3', 1000),
        (4, 'M0', 'M0', 992), (4, 'M0', 'M1', 998), (4, 'M0', 'M6', 1000)
)
SELECT row_id, s.band, s.bucket,
    coalesce(arg_min(target, per_mille) FILTER (eligible AND per_mille * n >= 1000 * r), s.bucket) AS new_bucket
FROM shuffled s LEFT JOIN quotas q ON q.band = s.band AND q.bucket = s.bucket
GROUP BY 1, 2, 3

WITH notched AS (
    SELECT kind, subject_id, CASE kind WHEN 'ISSUER' THEN currency_group END AS currency_group,
        (
            SELECT min(notch) FROM master_scale
            WHERE nullif(CASE agency WHEN 'A' THEN symbol_a WHEN 'B' THEN symbol_b WHEN 'C' THEN symbol_c END, '-')
                = CASE kind WHEN 'BOND' THEN replace(symbol, 'e', '') ELSE symbol END
        ) AS notch
    FROM ratings WHERE kind IN ('BOND', 'ISSUER') AND subject_id IS NOT NULL
)
SELECT kind, subject_id, currency_group, (count(*) OVER subject)::INT AS notches, notch
FROM (SELECT DISTINCT * FROM notched WHERE notch IS NOT NULL)
WINDOW subject AS (PARTITION BY kind, subject_id, currency_group)
QUALIFY row_number() OVER (subject ORDER BY notch) = least(notches, 2)

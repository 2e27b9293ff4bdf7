WITH listed AS (
    SELECT application_id, source AS recommendation, string_agg(trim(code, ' '), ' ' ORDER BY trim(code, ' ')) AS codes
    FROM side_lists WHERE list_name = 'REASONS' AND trim(code, ' ') <> '' GROUP BY ALL
), forms AS (
    SELECT *,
        CASE
            WHEN origin <> 'OLD' THEN decision
            WHEN decision = 'APPR' THEN 'A'
            WHEN decision = 'CANCL' THEN 'C'
            WHEN decision = 'DECLI' THEN 'D'
            WHEN decision IN ('EXPRE', 'WIP', '*****') THEN 'I'
            ELSE decision
        END AS decided,
        CASE origin WHEN 'OLD' THEN codes ELSE nullif(trim(decline_codes, ' '), '') END AS reasons,
        regexp_replace(public_records, '[CVP,.]', '', 'g') AS public_digits
    FROM applications LEFT JOIN listed USING (application_id, recommendation)
)
SELECT form_id,
    CASE WHEN decided = 'D' AND coalesce(reasons, '00') LIKE '00%' THEN 'C' ELSE decided END AS result,
    reasons,
    (year(received) - year(birth))::INT AS age,
    list_sum([12 * residence_years, residence_months])::INT AS residence,
    list_sum([12 * job_years, job_months])::INT AS employment,
    CASE WHEN marital IS NULL OR marital IN ('M', 'S') THEN marital ELSE 'O' END AS marital,
    CASE education WHEN 'B' THEN 'P' WHEN 'V' THEN NULL ELSE education END AS education,
    CASE WHEN supplementary IN ('Y', '1') THEN true WHEN supplementary IN ('N', '0') THEN false END AS supplementary,
    CASE WHEN vip IN ('Y', '1') THEN true WHEN vip IN ('N', '0') THEN false END AS vip,
    CASE WHEN blacklist IN ('Y', '1') THEN true WHEN blacklist IN ('N', '0') THEN false END AS blacklist,
    CASE WHEN fraud IN ('Y', '1') THEN true WHEN fraud IN ('N', '0') THEN false END AS fraud,
    CASE WHEN regexp_full_match(public_digits, '[0-9]{1,9}') THEN public_digits::INT END AS public_count
FROM forms

-- Rows that split bring G, rate, cover and lgd; the others bring the three plain measures.
SELECT source, row_id, slot, scenario, ltv,
    CASE WHEN splits THEN amount * G * (1 - rate) ELSE plain_crm END AS crm,
    CASE WHEN splits THEN crm * k ELSE plain_ead END AS ead,
    CASE WHEN splits THEN ead * rw / 100 ELSE plain_rwa END AS stressed_rwa,
    CASE WHEN splits THEN amount * G * rate END AS crm_npl,
    crm_npl * cover * k AS secured,
    crm_npl * (1 - cover) * k AS clean,
    clean * lgd AS ia,
    secured + clean - ia AS ead_npl,
    secured + 1.5 * (clean - ia) AS rwa_npl
FROM $rows

SELECT form_id, CASE
    WHEN h.supplementary THEN 100
    WHEN replace(customer_class, ' ', '') = 'S' THEN 120
    WHEN replace(staff_no, ' ', '') <> '' THEN 121
    WHEN replace(customer_class, ' ', '') = 'V' THEN 140
    WHEN h.vip THEN 141
    WHEN deviation_codes LIKE '%32%' THEN 142
    WHEN replace(customer_class, ' ', '') = 'P' THEN 160
    WHEN replace(income_type, ' ', '') = 'T7' THEN 161
    WHEN age IS NULL OR age < 18 OR age > 65 THEN 180
    WHEN stated_age IS NULL OR stated_age < 18 OR stated_age > 65 THEN 181
    WHEN reasons LIKE '%33%' THEN 200
    WHEN nullif(replace(income_type, ' ', ''), '') IS NULL THEN 220
    WHEN deviation_codes LIKE '%23%' THEN 221
    WHEN reasons LIKE '%37%' THEN 222
    WHEN reasons LIKE '%54%' THEN 223
    WHEN deviation_codes LIKE '%10%' THEN 240
    WHEN deviation_codes LIKE '%11%' THEN 241
    WHEN reasons LIKE '%01%' THEN 242
    WHEN h.blacklist THEN 260
    WHEN reasons LIKE '%02%' THEN 280
    WHEN public_count > 0 THEN 281
    WHEN deviation_codes LIKE '%13%' THEN 282
    WHEN reasons LIKE '%13%' THEN 300
    WHEN reasons LIKE '%32%' THEN 301
    WHEN deviation_codes LIKE '%31%' THEN 302
    WHEN deviation_codes LIKE '%12%' THEN 320
    WHEN reasons LIKE '%38%' THEN 321
    WHEN reasons LIKE '%36%' THEN 340
    WHEN h.fraud THEN 341
END AS exclusion
FROM applications JOIN ({{harmonize_applications}}) h USING (form_id)

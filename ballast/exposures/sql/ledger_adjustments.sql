WITH lines AS (
    FROM ({{typed_cells}}) WHERE feed = 'LEDGER'
), titles AS (
    SELECT file_id, unnest(texts) AS title, generate_subscripts(texts, 1)::INT AS slot
    FROM (FROM lines WHERE line_no = 5 QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_id) = 1)
), figures AS (
    SELECT row_id, slot, texts[3] AS code, numbers[4] AS sheet_rw, numbers[slot] AS figure,
        CASE
            WHEN title ILIKE 'Office%' THEN 'COMBINED'
            WHEN title ILIKE 'Subsidiary%' THEN 'SUBSIDIARY'
            WHEN title ILIKE 'Consol%' THEN 'CONSOLIDATION'
            WHEN title ILIKE 'Finance%' THEN 'FINANCE'
        END AS level
    FROM lines JOIN titles USING (file_id)
    WHERE line_no > 5 AND slot >= 5 AND texts[1] IS NOT NULL AND texts[3] IS NOT NULL
)
SELECT row_id, slot, level,
    CASE level WHEN 'FINANCE' THEN 'FINANCE' ELSE 'PARENT' END AS entity,
    string_split(code, '_')[1] AS portfolio,
    contains(code, '_Y_') AS short_term,
    level = 'FINANCE' AND code = 'IV_Y_20' AS elim_consolidated,
    CASE WHEN level = 'FINANCE' AND code = 'Ia_0' THEN 0 ELSE sheet_rw END AS rw,
    CASE level WHEN 'FINANCE' THEN figure ELSE figure * 1000 END AS amount,
    amount * rw / 100 AS rwa
FROM figures WHERE level IS NOT NULL AND figure IS NOT NULL

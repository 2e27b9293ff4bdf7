-- Rows are told apart by source, row_id and slot, and may bring an issuing_bank_id of their own.
WITH chosen AS (
    {{select_rating}}
), issuers AS (
    FROM chosen WHERE kind = 'ISSUER'
), parties AS (
    SELECT r.*, lead_guarantor,
        coalesce(issuing_bank_id, CASE entity WHEN 'MAINLAND' THEN bank_id END) AS issuing_bank,
        CASE WHEN currency[:2] IS NOT DISTINCT FROM country THEN 'LOC' ELSE 'FGN' END AS rating_group
    FROM $rows r
    JOIN (SELECT source, row_id, slot, min(guarantor_id) AS lead_guarantor FROM ({{guarantors($rows)}}) GROUP BY ALL)
        USING (source, row_id, slot)
    LEFT JOIN ({{bank_names}}) ON bank_name = trim(customer_name, ' ')
), waterfall AS (
    SELECT p.*, coalesce(b.notch, c.notch, g.notch, i.notch) AS found,
        CASE
            WHEN b.notch IS NOT NULL THEN 'BOND'
            WHEN c.notch IS NOT NULL THEN 'CUSTOMER'
            WHEN g.notch IS NOT NULL THEN 'GUARANTOR'
            WHEN i.notch IS NOT NULL THEN 'BANK'
        END AS basis,
        CASE WHEN portfolio IN ('IV', 'V') THEN CASE
            WHEN found IS NULL THEN 'RW'
            WHEN short_term IS NOT TRUE AND rw = 20 AND found > 4 THEN 'CAP'
        END END AS proxy
    FROM parties p
    LEFT JOIN (FROM chosen WHERE kind = 'BOND') b ON b.subject_id = account_id
    LEFT JOIN issuers c ON c.subject_id = customer_id AND c.currency_group = rating_group
    LEFT JOIN issuers g ON g.subject_id = lead_guarantor AND g.currency_group = rating_group
    LEFT JOIN issuers i ON i.subject_id = issuing_bank AND i.currency_group = rating_group
), final AS (
    SELECT *, CASE
        WHEN proxy IS NULL THEN found
        WHEN proxy = 'CAP' THEN 4
        WHEN short_term THEN CASE rw WHEN 20 THEN 8 WHEN 50 THEN 12 END
        ELSE CASE rw WHEN 20 THEN 4 WHEN 50 THEN 8 WHEN 100 THEN 12 END
    END AS notch
    FROM waterfall
)
SELECT final.*, nullif(symbol_a, '-') AS symbol FROM final LEFT JOIN master_scale USING (notch)

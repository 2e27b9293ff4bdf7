-- The exposure fact with all its columns.
WITH june AS ({{june_slices}}),
corrected AS MATERIALIZED ({{reclassified(june)}}),
flagged AS MATERIALIZED (SELECT * EXCLUDE (consolidated, solo) FROM ({{scoped(corrected)}})),
manual AS (
    {{rule_inserts}}
    UNION ALL BY NAME SELECT 'BRANCH' AS source, * FROM ({{normalize_branch_feeds}})
    UNION ALL BY NAME SELECT 'LEDGER' AS source, * FROM ({{ledger_adjustments}})
    UNION ALL BY NAME SELECT 'DERIVATIVE' AS source, * FROM ({{derivative_adjustments}})
),
united AS MATERIALIZED (
    SELECT 'SYSTEM' AS source, 0 AS slot, f.* REPLACE (
        o.portfolio AS portfolio, o.rw AS rw, o.rwa AS rwa, f.deleted OR o.deleted AS deleted,
        coalesce(o.rule_id, f.adjustment) AS adjustment
    )
    FROM flagged f JOIN ({{rule_outcomes(flagged)}}) o USING (row_id)
    UNION ALL BY NAME
    SELECT * REPLACE (
        coalesce(slot, 0) AS slot, false AS deleted, coalesce(elim_consolidated, false) AS elim_consolidated
    ), false AS elim_combined, portfolio AS orig_portfolio, amount AS orig_amount, rw AS orig_rw
    FROM manual
),
with_ratings AS MATERIALIZED ({{rated(united)}}),
with_units AS MATERIALIZED ({{classes_and_units(with_ratings)}})
SELECT *,
    (source = 'SYSTEM' AND entity = 'PARENT' OR source IN ('RULE', 'BRANCH') OR level = 'COMBINED') IS TRUE AS own_book,
    NOT deleted AND NOT elim_combined AND NOT elim_consolidated AS consolidated,
    NOT deleted AND NOT elim_combined AND own_book AS solo
FROM ({{allocated(with_units)}})

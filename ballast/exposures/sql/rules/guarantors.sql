-- Each row with every distinct guarantor of its collateral.
SELECT r.*, g.guarantor_id, g.guarantor_name
FROM $rows r
LEFT JOIN (
    SELECT DISTINCT collateral_id, collateral_rec, collateral_rank, facility_id, guarantor_id,
        nullif(concat_ws(' ', nullif(trim(name_1, ' '), ''), nullif(trim(name_2, ' '), '')), '') AS guarantor_name
    FROM collateral
) g
    ON r.collateral_id = g.collateral_id
    AND r.collateral_rec IS NOT DISTINCT FROM g.collateral_rec
    AND r.collateral_rank IS NOT DISTINCT FROM g.collateral_rank
    AND r.facility_id IS NOT DISTINCT FROM g.facility_id

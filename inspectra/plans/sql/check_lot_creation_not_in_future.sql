-- uses: dim_inspection_lot
SELECT inspection_lot_number, lot_creation_date AS offending_value FROM dim_inspection_lot WHERE lot_creation_date > DATE '2026-06-30'

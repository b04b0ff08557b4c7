-- uses: dim_inspection_lot
SELECT inspection_lot_number, lot_quantity FROM dim_inspection_lot WHERE lot_quantity < 0

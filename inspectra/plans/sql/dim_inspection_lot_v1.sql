-- uses: dim_inspection_lot
SELECT * EXCLUDE (material_sid, lot_profile_sid) FROM dim_inspection_lot

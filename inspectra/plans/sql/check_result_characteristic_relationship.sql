-- uses: fct_inspection_result, dim_characteristic
SELECT inspection_lot_number, characteristic_code, characteristic_sid FROM fct_inspection_result f
WHERE characteristic_sid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_characteristic c WHERE c.characteristic_sid = f.characteristic_sid)

-- uses: inspection_lot
-- Final inspections created on or after 2023-06-30, keyed.
SELECT ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(inspection_lot_number AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS inspection_lot_sid, inspection_lot_number, material_number, plant,
  production_order_number, inspection_type, lot_quantity, lot_creation_date, usage_decision_code,
  usage_decision_date, lot_status, is_accepted, is_rejected, is_decision_made,
  ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(material_number AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS material_sid, ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(inspection_type AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(lot_status AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(usage_decision_code AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(is_decision_made AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(is_accepted AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(is_rejected AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS lot_profile_sid
FROM inspection_lot
WHERE inspection_type = '04' AND lot_creation_date >= DATE '2023-06-30'

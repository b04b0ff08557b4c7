-- uses: defect, dim_inspection_lot, dim_defect_code, dim_production_order
SELECT d.inspection_lot_sid, c.defect_code_sid, o.production_order_sid, f.notification_number, f.defect_item_number,
  f.defect_code, f.code_group, f.defect_description, f.defect_quantity, f.notification_date
FROM defect f
JOIN dim_inspection_lot d ON f.inspection_lot_number = d.inspection_lot_number
LEFT JOIN dim_defect_code c ON f.code_group = c.code_group AND f.defect_code = c.defect_code
LEFT JOIN dim_production_order o ON f.production_order_number = o.production_order_number

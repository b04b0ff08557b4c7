-- uses: inspection_lot, dim_inspection_lot, defect, dim_production_order
-- Accumulating snapshot per in-perimeter lot.
SELECT d.inspection_lot_sid, o.production_order_sid, l.inspection_lot_number, l.material_number, l.lot_status,
  l.lot_creation_date AS created_date, l.usage_decision_date AS decision_date,
  CAST(l.usage_decision_date - l.lot_creation_date AS INTEGER) AS days_to_decision,
  CAST(DATE '2026-06-30' - l.lot_creation_date AS INTEGER) AS lot_age_days,
  l.is_accepted, l.is_rejected, coalesce(t.qty, 0)::BIGINT AS total_defect_quantity,
  coalesce(t.lines, 0)::BIGINT AS defect_line_count, l.sync_datetime AS lot_sync_datetime
FROM inspection_lot l
JOIN dim_inspection_lot d ON l.inspection_lot_number = d.inspection_lot_number
LEFT JOIN (SELECT inspection_lot_number, sum(defect_quantity) AS qty, count(*) AS lines FROM defect GROUP BY 1) t
  ON l.inspection_lot_number = t.inspection_lot_number
LEFT JOIN dim_production_order o ON l.production_order_number = o.production_order_number

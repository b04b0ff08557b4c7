-- uses: agg_quality_kpi, cycle_time_by_material, fct_quality_defect, dim_inspection_lot
SELECT k.material_number, k.first_pass_yield, k.defect_ppm, k.in_spec_rate, c.avg_days_to_decision,
  t.defect_code AS top_defect_code, t.qty::BIGINT AS top_defect_quantity
FROM agg_quality_kpi k
LEFT JOIN cycle_time_by_material c ON k.material_number IS NOT DISTINCT FROM c.material_number
LEFT JOIN (SELECT d.material_number, f.defect_code, sum(f.defect_quantity) AS qty
           FROM fct_quality_defect f JOIN dim_inspection_lot d ON f.inspection_lot_sid = d.inspection_lot_sid
           WHERE f.defect_code IS NOT NULL GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY d.material_number ORDER BY sum(f.defect_quantity) DESC NULLS LAST, f.defect_code) = 1) t
  ON k.material_number IS NOT DISTINCT FROM t.material_number

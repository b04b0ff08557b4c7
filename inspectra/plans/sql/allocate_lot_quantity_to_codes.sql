-- uses: bridge_lot_defect_code, dim_inspection_lot, dim_defect_code
SELECT b.defect_code_sid, c.defect_code, c.code_group, b.lots, b.allocated_lot_quantity
FROM (SELECT b.defect_code_sid, count(*)::BIGINT AS lots,
        coalesce(sum(d.lot_quantity * b.allocation_factor), 0.0)::DOUBLE AS allocated_lot_quantity
      FROM bridge_lot_defect_code b LEFT JOIN dim_inspection_lot d ON b.inspection_lot_sid = d.inspection_lot_sid
      GROUP BY 1) b
LEFT JOIN (SELECT defect_code_sid, min(defect_code) AS defect_code, min(code_group) AS code_group
           FROM dim_defect_code GROUP BY 1) c ON b.defect_code_sid = c.defect_code_sid

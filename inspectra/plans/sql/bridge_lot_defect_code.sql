-- uses: defect, dim_inspection_lot
SELECT inspection_lot_sid, defect_code_sid, defect_quantity,
  CASE WHEN sum(defect_quantity) OVER (PARTITION BY inspection_lot_sid) <> 0
       THEN defect_quantity::DOUBLE / (sum(defect_quantity) OVER (PARTITION BY inspection_lot_sid))::DOUBLE END AS allocation_factor
FROM (SELECT d.inspection_lot_sid, ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(f.code_group AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(f.defect_code AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS defect_code_sid,
             sum(f.defect_quantity)::BIGINT AS defect_quantity
      FROM defect f JOIN dim_inspection_lot d ON f.inspection_lot_number = d.inspection_lot_number
      GROUP BY 1, 2)

-- uses: fct_inspection_result, dim_inspection_lot
SELECT r.inspection_lot_number, r.characteristic_code, o.material_number, o.plant, r.inspection_date, g.last_good_date,
       count(l.inspection_lot_number) AS suspect_lots, coalesce(sum(l.lot_quantity), 0)::BIGINT AS suspect_quantity
FROM fct_inspection_result r
JOIN dim_inspection_lot o USING (inspection_lot_number)
LEFT JOIN (
    SELECT b.inspection_lot_number, b.characteristic_code, max(p.inspection_date) AS last_good_date
    FROM fct_inspection_result b
    JOIN dim_inspection_lot bl USING (inspection_lot_number)
    JOIN fct_inspection_result p ON p.characteristic_code = b.characteristic_code AND p.is_in_spec AND p.inspection_date < b.inspection_date
    JOIN dim_inspection_lot pl ON pl.inspection_lot_number = p.inspection_lot_number AND pl.material_number = bl.material_number AND pl.plant = bl.plant
    WHERE NOT b.is_in_spec
    GROUP BY ALL
) g ON g.inspection_lot_number = r.inspection_lot_number AND g.characteristic_code = r.characteristic_code
JOIN dim_inspection_lot l
  ON l.inspection_lot_number = r.inspection_lot_number
  OR (l.material_number = o.material_number AND l.plant = o.plant
      AND l.lot_creation_date <= r.inspection_date AND (g.last_good_date IS NULL OR l.lot_creation_date > g.last_good_date)
      AND NOT EXISTS (SELECT 1 FROM fct_inspection_result x
                      WHERE x.inspection_lot_number = l.inspection_lot_number AND x.characteristic_code = r.characteristic_code AND x.is_in_spec))
WHERE NOT r.is_in_spec
GROUP BY ALL

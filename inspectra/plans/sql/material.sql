-- uses: inspection_lot
-- Material master from all lots with product family from the orders.
SELECT m.material_number, coalesce(f.product_family, 'UNASSIGNED') AS product_family, m.plant_count,
  m.first_lot_date, m.latest_lot_date, m.lots_seen
FROM (SELECT material_number, count(DISTINCT plant) AS plant_count, min(lot_creation_date) AS first_lot_date,
        max(lot_creation_date) AS latest_lot_date, count(*) AS lots_seen
      FROM inspection_lot GROUP BY material_number) m
LEFT JOIN (SELECT DISTINCT material_number, product_family FROM production_order) f
  ON m.material_number = f.material_number

-- Consumed orders as delivered, with source tag and sync time.
SELECT production_order_number, material_number, product_family, plant, creation_date, order_quantity,
  'production_management' AS source_system, last_changed AS sync_datetime
FROM production_order

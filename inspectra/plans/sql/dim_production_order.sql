-- uses: stg_production_order
SELECT ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(production_order_number AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS production_order_sid, production_order_number, material_number,
  product_family, plant, creation_date, order_quantity
FROM stg_production_order
